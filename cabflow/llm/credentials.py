"""Search for passwords, keys and tokens in text, as column expressions throughout.

Three patterns find credentials by their form: assignments to a telling name,
access key numbers, and long runs of hexadecimal digits. A battery of
randomness tests adds tokens that no pattern knows. For each long token the
encoding is inferred from its characters, and its characters become numbers in
that encoding's alphabet. Three figures follow:

- the chi-squared distance from an even use of the alphabet,
- the number of runs above and below the middle of the alphabet,
- the correlation of each character with the next.

Generated keys use their alphabet evenly and without order. Ordinary
identifiers do not, and their chi-squared distance grows with length, so the
probability that an ordinary identifier looks as even as the token falls with
length: short tokens need much more to be reported. Over all tokens of the
corpus these probabilities go through Benjamini-Hochberg control, which bounds
the share of false reports.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.texts import documents

ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGNED_LENGTH = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"(?<![0-9a-f])[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")

TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
FALSE_SHARE = 0.05
STRUCTURE_LIMIT = 3.3  # standard deviations of the runs and correlation tests
BINS_A_BIT = 8
MAX_BITS = 256

# Encoding: pattern, alphabet, and by how much per character ordinary identifiers
# that fit the pattern exceed the chi-squared distance of random ones.
ENCODINGS = (
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", "0123456789abcdef", 1.5),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", "0123456789ABCDEF", 1.5),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 1.5),
    (r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 1.5),
    (r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789", 1.5),
    (
        r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+$",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
        2.0,
    ),
)

REDACTED = "[REDACTED]"
BLOCK_CHARACTERS = 4096
_SPAN = "struct<start:int,place:int,end:int,kind:string>"


def _once(value: Column, use) -> Column:
    """use(value), with the value worked out once; Spark would repeat it wherever an expression names it."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine) -> Column:
    """Combine every element with all before it.

    Each pass combines the elements a stride apart and doubles the stride, so
    long lists take few passes and no list is copied element by element.
    """
    passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(2)))).cast("int")
    strides = F.transform(F.sequence(F.lit(1), passes), lambda i: F.pow(2, i - 1).cast("int"))
    return F.aggregate(
        strides, values,
        lambda done, stride: F.transform(
            done, lambda x, at: F.when(at >= stride, combine(x, F.get(done, at - stride))).otherwise(x)
        ),
    )


def _matches(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """(span, value) of all leftmost matches that do not overlap, with places in code points.

    The text between matches comes from a split by the same pattern, so
    adding up lengths gives each match its place. ``value`` is the text of one
    group of the pattern.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = whole if value_group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    parts = F.arrays_zip(
        F.transform(whole, lambda x: F.length(x)).alias("size"),
        F.transform(F.split(text, pattern, -1), lambda x: F.length(x)).alias("gap"),
        values.alias("value"),
    )

    def placed(parts: Column) -> Column:
        ends = _once(F.transform(parts, lambda p: p["gap"] + F.coalesce(p["size"], F.lit(0))), lambda x: _running(x, lambda a, b: a + b))
        return F.zip_with(
            parts, ends,
            lambda part, end: F.struct(
                F.struct(
                    (end - part["size"]).alias("start"), F.lit(KINDS.index(kind)).alias("place"), end.alias("end"), F.lit(kind).alias("kind")
                ).alias("span"),
                part["value"].alias("value"),
            ),
        )

    # The text behind the last match comes without a value.
    found = F.filter(_once(parts, placed), lambda m: m["value"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<struct<span:{_SPAN},value:string>>"))


def _spans(text: Column, pattern: str, kind: str, value_group: int = 0, value_length: int = 0) -> Column:
    """Places of the matches whose value has at least so many characters."""
    found = F.filter(_matches(text, pattern, kind, value_group), lambda m: F.length(m["value"]) >= value_length)
    return F.transform(found, lambda m: m["span"])


def _numbers(token: Column, alphabet: str) -> Column:
    """Each character's place in the alphabet; the web-safe signs count as their usual ones."""
    characters = F.split(F.translate(token, "-_", "+/"), "")
    return F.transform(characters, lambda c: F.instr(F.lit(alphabet), c).cast("double") - 1)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _pairs(values: Column, combine) -> Column:
    """combine(x, next x) for every character but the last."""
    length = F.size(values) - 1
    return F.zip_with(F.slice(values, 1, length), F.slice(values, 2, length), combine)


def surprise(token: Column) -> Column:
    """Bits of evidence that a token was generated; null if no encoding fits or the tests find structure.

    Every token with digits and letters fits one. Only the encoding with both
    cases has signs of its own; in all others they separate parts, such as a
    prefix from its key, and are left out.
    """

    def judged(x: Column) -> Column:
        result = F.lit(None).cast("double")
        for pattern, alphabet, excess in reversed(ENCODINGS):
            result = F.when(x.rlike(pattern), _surprise(_numbers(x, alphabet), len(alphabet), excess)).otherwise(result)
        return result

    both_cases = token.rlike("[a-z]") & token.rlike("[A-Z]")
    plain = F.when(both_cases, token).otherwise(F.translate(token, "+/_-", ""))
    return F.transform(F.array(plain), judged)[0]


def _surprise(numbers: Column, letters: int, excess: float) -> Column:
    def judged(x: Column) -> Column:
        n = F.size(x).cast("double")
        squares = _sum(
            F.transform(F.array_distinct(x), lambda v: F.pow(F.size(F.filter(x, lambda y: y == v)).cast("double"), F.lit(2.0)))
        )
        distance = squares * letters / n - n
        expected = (letters - 1) + n * excess
        spread = F.sqrt(2 * (letters - 1) + 4 * n * excess)
        evenness = F.greatest((expected - distance) / spread, F.lit(0.0))

        high = _sum(F.transform(x, lambda v: (v >= letters / 2).cast("double")))
        runs = 1 + _sum(_pairs(x, lambda a, b: ((a >= letters / 2) != (b >= letters / 2)).cast("double")))
        usual = 2 * high * (n - high) / n + 1
        runs_off = (runs - usual) / F.sqrt(F.greatest((usual - 1) * (usual - 2) / (n - 1), F.lit(0.01)))

        # Products are summed before the mean comes in: within a sum it would be worked out for every character.
        total = _sum(x)
        mean = total / n
        variance = _sum(F.transform(x, lambda v: v * v)) - n * mean * mean
        ends = x[0] + F.element_at(x, -1)
        together = _sum(_pairs(x, lambda a, b: a * b)) - mean * (2 * total - ends) + (n - 1) * mean * mean
        correlation_off = (together / F.greatest(variance, F.lit(1e-9)) + 1 / n) * F.sqrt(n)

        structured = (F.abs(runs_off) > STRUCTURE_LIMIT) | (F.abs(correlation_off) > STRUCTURE_LIMIT)
        # exp(-z*z/2)/2 bounds the normal tail from above.
        return F.when(~structured, 1 + evenness * evenness / 2 / math.log(2))

    return F.transform(F.array(numbers), judged)[0]


def _tokens(text: Column) -> Column:
    """Spans of long tokens with their evidence, for those that the tests let through."""
    tokens = F.transform(
        _matches(text, TOKEN, "random"), lambda m: F.struct(m["span"].alias("span"), surprise(m["value"]).alias("bits"))
    )
    return F.filter(tokens, lambda t: t["bits"].isNotNull())


def evidence_threshold(tokens: DataFrame, false_share: float = FALSE_SHARE) -> float:
    """Bits from which tokens are reported, by Benjamini-Hochberg over all tokens of the corpus.

    ``tokens`` has one ``bits`` column. The bits are counted in narrow bins,
    so what reaches the driver has a fixed size however many tokens there are.
    """
    number = F.floor(F.least(F.col("bits"), F.lit(float(MAX_BITS))) * BINS_A_BIT).cast("int")
    bins = tokens.groupBy(number.alias("bin")).count().collect()
    total, above, least = sum(r["count"] for r in bins), 0, math.inf
    for row in sorted(bins, key=lambda r: -r["bin"]):
        above += row["count"]
        if 2.0 ** (-row["bin"] / BINS_A_BIT) * total <= false_share * above:
            least = row["bin"] / BINS_A_BIT
    return least


def find_credentials(docs: DataFrame, false_share: float = FALSE_SHARE, name: str = "credentials") -> DataFrame:
    """All columns of ``docs`` plus ``credentials``: (start, place, end, kind) by start, end exclusive.

    A column of that ``name`` in ``docs`` is replaced.

    ``place`` orders kinds that start together. Places count code points.
    Random-looking tokens are reported where they overlap no pattern's match.
    Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = docs.select(F.explode(_tokens(text)).alias("token")).select("token.bits")
    least = evidence_threshold(tokens, false_share)
    known = F.concat(
        _spans(text, ASSIGNMENT, "assign", 2, ASSIGNED_LENGTH),
        _spans(text, ACCESS_KEY, "access"),
        _spans(text, HEX_RUN, "hex"),
    )

    def added(spans: Column) -> Column:
        if least == math.inf:
            return spans
        new = F.filter(
            _tokens(text),
            lambda t: (t["bits"] >= least)
            & ~F.exists(spans, lambda s: (s["start"] < t["span"]["end"]) & (t["span"]["start"] < s["end"])),
        )
        return F.concat(spans, F.transform(new, lambda t: t["span"]))

    return docs.withColumn(name, F.array_sort(F.transform(F.array(known), added)[0]))


def _part(blocks: Column, start: Column, end: Column) -> Column:
    """Characters from start to end of a text given in blocks, without counting from its beginning."""
    numbers = F.sequence(F.floor(start / BLOCK_CHARACTERS).cast("int"), F.floor((end - 1) / BLOCK_CHARACTERS).cast("int"))

    def piece(number: Column) -> Column:
        first = F.greatest(start - number * BLOCK_CHARACTERS, F.lit(0))
        return F.substring(F.get(blocks, number), first + 1, end - number * BLOCK_CHARACTERS - first)

    return F.when(end > start, F.array_join(F.transform(numbers, piece), "")).otherwise("")


def redact(docs: DataFrame, mark: str = REDACTED) -> DataFrame:
    """The same documents with every credential in ``text`` replaced by ``mark``."""
    name = f"credentials_{uuid.uuid4().hex}"
    found = find_credentials(docs, name=name)
    text, spans = F.col("text"), F.col(name)
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARACTERS}}}"), F.lit(0))
    reach = _running(F.transform(spans, lambda s: s["end"]), F.greatest)  # end of each span or of one before

    def redacted(cut: Column) -> Column:
        def before(span: Column, at: Column) -> Column:
            done = F.when(at > 0, F.get(cut["reach"], at - 1)).otherwise(0)
            return F.when(span["start"] >= done, F.concat(_part(cut["blocks"], done, span["start"]), F.lit(mark))).otherwise("")

        rest = _part(cut["blocks"], F.element_at(cut["reach"], -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, before), ""), rest)

    cut = F.transform(F.array(F.struct(blocks.alias("blocks"), reach.alias("reach"))), redacted)[0]
    return found.withColumn("text", F.when(F.size(name) > 0, cut).otherwise(text)).drop(name)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def credential_report(spans: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the patterns' matches, and all spans as ``kind:start:end`` text."""
    found = F.col("credentials")

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter(found, lambda s: s["kind"] != "random")
    return spans.select(
        "doc_id",
        *(count(kind) for kind in KINDS[:3]),
        F.sha2(_written(known), 256).alias("base_sha256"),
        _written(found).alias("spans"),
    )


def credentials_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all documents."""
    return credential_report(find_credentials(documents(spark, tables_dir)))
