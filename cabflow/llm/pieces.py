"""Encoding and decoding with a subword piece model, many words at a time.

Works with SentencePiece models of the byte-pair kind with byte fallback, and
gives the ids that the library itself gives. Words of equal length advance
together, one character a step, in a Viterbi search: for each possible last
piece the state before it is known, hashes of substrings find the pieces among
sorted keys, and the best allowed piece is stored as a back pointer. Long words
are filled up to a common length. Text without spaces is cut into overlapping
stretches that advance together, too. What is found at a place depends only on
the places before that one piece can reach, so two stretches that agree on so
many places agree from there on.

What is allowed makes the result the byte-pair one. Two pieces may stand side
by side unless byte-pair merging would have joined parts of them first: some
part at the end of the left piece and some part at the start of the right one
form a piece that is merged before either part is used up within its own piece.
A segmentation whose neighbours are all allowed is the one that merging makes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.texts import documents, ids_and_texts, mixed, range_hashes, text_bytes, text_chunks

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NEVER = 1 << 30
PROBE_BITS = 20
MEMORY_BITS = 21
CHUNK_BYTES = 2 << 20
DECODED_AT_ONCE = 500
EXACT_CHARACTERS = 24  # words up to this length are not filled up
LONG_CHARACTERS = 512  # words beyond it are cut into stretches
STRETCH, OVERLAP = 256, 64
_FILL = 0xFFFFFFFF  # no character, so part of no piece


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def _character_values(codes: np.ndarray) -> np.ndarray:
    return mixed(codes.astype(np.uint64) + np.uint64(1))


def _key(piece: str) -> int:
    """Hash that grows to the left: the last character has factor 1."""
    values = _character_values(np.array([ord(c) for c in reversed(piece)]))
    factors = MULTIPLIER ** np.arange(len(piece), dtype=np.uint64)
    return int((values * factors).sum(dtype=np.uint64))


def _merge_order(piece: str, ranks: dict[str, int]) -> tuple[str, str] | None:
    """The two parts that merging joins last to make a piece; None if it never gets there."""
    parts = list(piece)
    while len(parts) > 2:
        joined = [ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        at = min(range(len(joined)), key=joined.__getitem__)
        if joined[at] == NEVER:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


@dataclass
class PieceModel:
    """Sorted piece keys, and for each piece the parts that lie at its two ends."""

    keys: np.ndarray
    ids: np.ndarray
    longest: int
    left_ends: np.ndarray  # parts at the start of each piece
    left_used: np.ndarray  # when each part is merged into the next larger one
    right_ends: np.ndarray
    right_used: np.ndarray
    joins: np.ndarray  # sorted (left id << 20 | right id) that form a piece
    join_ranks: np.ndarray
    byte_ids: np.ndarray
    runs: list[list[int]]  # ids of so many spaces in a row
    memory: tuple[np.ndarray, np.ndarray] | None = field(default=None, repr=False)
    probe: np.ndarray | None = field(default=None, repr=False)

    @property
    def unknown(self) -> int:
        """Stands for a character without a piece; written as its bytes."""
        return len(self.left_ends) - 1

    @classmethod
    def load(cls, path: str) -> PieceModel:
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        count = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(count)]
        usual = [
            i for i in range(count)
            if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))
            and (len(names[i]) == 1 or names[i].strip(SPACE))
        ]
        order = sorted((i for i in usual if len(names[i]) > 1), key=lambda i: (-library.get_score(i), i))
        ranks = {names[i]: rank for rank, i in enumerate(order)}
        number = {names[i]: i for i in usual}
        ends = {name: _merge_order(name, ranks) for name in ranks}

        def spines(side: int) -> tuple[np.ndarray, np.ndarray]:
            chains = []
            for name in names:
                chain, used = [], NEVER
                while name in number:
                    chain.append((number[name], used))
                    if ends.get(name) is None:
                        break
                    used, name = ranks[name], ends[name][side]
                chains.append(chain)
            width = max(map(len, chains))
            table = np.array([c + [(-1, -1)] * (width - len(c)) for c in [*chains, []]])
            return table[:, :, 0], table[:, :, 1]

        joins = sorted(
            (number[name[:cut]] << 20 | number[name[cut:]], rank)
            for name, rank in ranks.items() for cut in range(1, len(name))
            if name[:cut] in number and name[cut:] in number
        )
        reached = [i for i in usual if len(names[i]) == 1 or ends[names[i]]]
        keyed = sorted((_key(names[i]), i) for i in reached)
        (left_ends, left_used), (right_ends, right_used) = spines(0), spines(1)
        return cls(
            np.array([k for k, _ in keyed], np.uint64), np.array([i for _, i in keyed]), max(len(names[i]) for i in reached),
            left_ends, left_used, right_ends, right_used,
            np.array([k for k, _ in joins]), np.array([r for _, r in joins]),
            np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]),
            [[], [number[SPACE]], *(library.encode(" " * k) for k in range(1, 32))],  # the library adds one space
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece of each key, or -1."""
        if self.probe is None:
            self.probe = np.zeros(1 << PROBE_BITS, bool)
            self.probe[self.keys >> np.uint64(64 - PROBE_BITS)] = True
        out = np.full(len(keys), -1)
        likely = np.flatnonzero(self.probe[keys >> np.uint64(64 - PROBE_BITS)])
        at = np.minimum(np.searchsorted(self.keys, keys[likely]), len(self.keys) - 1)
        out[likely] = np.where(self.keys[at] == keys[likely], self.ids[at], -1)
        return out

    def _side_by_side(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        a, b = self.right_ends[left][:, :, None], self.left_ends[right][:, None, :]
        pairs = np.where((a >= 0) & (b >= 0), a << 20 | b, -1)
        at = np.minimum(np.searchsorted(self.joins, pairs), len(self.joins) - 1)
        rank = np.where(self.joins[at] == pairs, self.join_ranks[at], NEVER)
        # Of equal merges the leftmost comes first.
        early = (rank < self.right_used[left][:, :, None]) & (rank <= self.left_used[right][:, None, :]) & (rank < NEVER)
        return ~early.any(axis=(1, 2))

    def allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves these pieces apart; answers are remembered by pair."""
        if self.memory is None:
            self.memory = (np.full(1 << MEMORY_BITS, -1), np.zeros(1 << MEMORY_BITS, bool))
        known, answers = self.memory
        pairs = left << 20 | right
        slot = (mixed(pairs.view(np.uint64)) >> np.uint64(64 - MEMORY_BITS)).astype(np.int64)
        out = answers[slot]
        missing = np.flatnonzero(known[slot] != pairs)
        if len(missing):
            new, where = np.unique(pairs[missing], return_inverse=True)
            fresh = np.concatenate(
                [self._side_by_side(new[i : i + 20_000] >> 20, new[i : i + 20_000] & 0xFFFFF) for i in range(0, len(new), 20_000)]
            )
            out[missing] = fresh[where]
            # One pair per slot: the first wins, so that a slot's pair and answer belong together.
            slots, first = np.unique(slot[missing], return_index=True)
            known[slots], answers[slots] = pairs[missing][first], out[missing][first]
        return out

    def _search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every beginning of each row its last piece and how many characters that has."""
        words, length = codes.shape
        values = _character_values(codes)
        last = np.full((words, length + 1), -1)
        size = np.zeros((words, length + 1), np.int64)
        for end in range(1, length + 1):
            key, factor = np.zeros(words, np.uint64), 1
            best = np.full(words, -1)
            for span in range(1, min(end, self.longest) + 1):
                key = key + values[:, end - span] * np.uint64(factor)
                factor = factor * int(MULTIPLIER) % (1 << 64)
                piece = self.find(key)
                if span == 1:
                    piece[piece < 0] = self.unknown
                rows = np.flatnonzero(piece >= 0)
                if end > span:
                    rows = rows[self.allowed(last[rows, end - span], piece[rows])]
                better = rows[span > best[rows]]
                best[better], last[better, end] = span, piece[better]
            size[:, end] = best
        return last, size

    def segment(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pieces by their last character (else -1) for words of the given lengths, one a row."""
        last, size = self._search(codes)
        out = np.full(codes.shape, -1)
        at, rows = lengths.copy(), np.arange(len(codes))
        while len(rows):
            out[rows, at[rows] - 1] = last[rows, at[rows]]
            at[rows] -= size[rows, at[rows]]
            rows = rows[at[rows] > 0]
        return out

    def segment_long(self, words: list[np.ndarray], stretch: int = STRETCH, overlap: int = OVERLAP) -> list[np.ndarray]:
        """As :meth:`segment`, for long words of any length, whose stretches all advance together."""
        overlap = max(overlap, self.longest)
        counts = [max(-(-(len(codes) - overlap) // stretch), 1) for codes in words]
        views = []
        for codes, count in zip(words, counts, strict=True):
            filled = np.full(count * stretch + overlap, _FILL, np.uint32)
            filled[: len(codes)] = codes[: len(filled)]
            views.append(np.lib.stride_tricks.sliding_window_view(filled, stretch + overlap)[::stretch])
        found = self._search(np.concatenate(views))
        before, after = slice(stretch + overlap - self.longest + 1, None), slice(overlap - self.longest + 1, overlap + 1)
        out, again = [np.zeros(0, np.int64)] * len(words), []
        for i, end in enumerate(np.cumsum(counts).tolist()):
            own = [x[end - counts[i] : end] for x in found]
            if not all(np.array_equal(x[:-1, before], x[1:, after]) for x in own):
                again.append(i)
                continue
            last, size = (np.concatenate([x[0, : overlap + 1], x[:, overlap + 1 :].ravel()]) for x in own)
            steps, at, ends = size.tolist(), len(words[i]), []
            while at:
                ends.append(at)
                at -= steps[at]
            out[i] = np.full(len(words[i]), -1)
            out[i][np.array(ends) - 1] = last[ends]
        if again:  # some repeating characters are cut otherwise from every start
            for i, pieces in zip(again, self.segment_long([words[i] for i in again], 2 * stretch, 2 * overlap), strict=True):
                out[i] = pieces
        return out

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where those of each text begin."""
        data, bounds = text_bytes(column)
        starts, ends, first = _units(data, bounds)
        hashes = range_hashes(data, starts, ends)
        _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        pool, places, sizes = self._encode_units(data, starts[sample], ends[sample])
        counts = sizes[which]
        begin = np.cumsum(counts) - counts
        at = np.repeat(places[which] - begin, counts) + np.arange(counts.sum())
        return pool[at], np.concatenate([begin, [counts.sum()]])[first]

    def _encode_units(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of units (spaces, then a word): all ids, where each unit's begin, and how many it has."""
        whole = data.tobytes()
        texts = [whole[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        words = [SPACE + t.lstrip(" ") if t[:1] == " " else t for t in texts]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        spaced = np.fromiter((t[:2] == "  " for t in texts), bool, len(texts))
        places, sizes = np.zeros((2, len(words)), np.int64)
        pool, used = [np.zeros(0, np.int64)], 0
        filled = _filled(lengths)
        for length in np.unique(filled).tolist():
            same = np.flatnonzero(filled == length)
            joined = np.frombuffer("".join(words[i] for i in same).encode("utf-32-le"), "<u4")
            if length:
                codes = np.full((len(same), length), _FILL, np.uint32)
                codes[np.arange(length) < lengths[same][:, None]] = joined
                pieces = self.segment(codes, lengths[same])
                found, odd, written = (pieces >= 0).sum(axis=1), (pieces == self.unknown).any(axis=1), pieces[pieces >= 0]
            else:
                pieces = self.segment_long(np.split(joined, np.cumsum(lengths[same])[:-1]))
                found, odd = [(row >= 0).sum() for row in pieces], np.array([self.unknown in row for row in pieces])
                written = np.concatenate([row[row >= 0] for row in pieces])
            sizes[same] = found
            places[same] = used + np.cumsum(sizes[same]) - sizes[same]
            pool.append(written)
            used += len(written)
            for row in np.flatnonzero(odd | spaced[same]).tolist():
                i = same[row]
                pool.append(np.array(self._written(texts[i], words[i], pieces[row][: lengths[i]])))
                places[i], sizes[i] = used, len(pool[-1])
                used += len(pool[-1])
        return np.concatenate(pool), places, sizes

    def _written(self, text: str, word: str, pieces: np.ndarray) -> list[int]:
        ends = np.flatnonzero(pieces >= 0)
        ids = pieces[ends].tolist()
        if self.unknown in ids:
            ids = [
                x for i, end in zip(ids, ends.tolist(), strict=True)
                for x in ([i] if i != self.unknown else self.byte_ids[list(word[end].encode())].tolist())
            ]
        spaces = len(text) - len(text.lstrip(" "))
        if spaces > 1:
            alone = ids[0] == self.runs[1][0]  # the last space joined no letter, so it joins the other spaces
            run = spaces if alone else spaces - 1
            longest = len(self.runs) // 2
            ids = self.runs[longest] * (run // longest) + self.runs[run % longest] + ids[alone:]
        return ids


def _filled(lengths: np.ndarray) -> np.ndarray:
    """Lengths to which words are filled up: few for those of medium length; 0 for those to be cut into stretches."""
    steps = np.array([*range(EXACT_CHARACTERS + 1), 32, 48, 64, 96, 128, 192, 256, 384, LONG_CHARACTERS, 0])
    return steps[np.searchsorted(steps[:-1], lengths)]


def _units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units that merging never crosses: each starts with the spaces before a word, or after a line feed."""
    begins = np.zeros(len(data), bool)
    space = data == 0x20
    begins[1:] = (space[1:] & ~space[:-1]) | (data[:-1] == 0x0A)
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, bounds)


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids array<int>) for every document, over its whole text.

    Null and empty texts have no ids. Further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel.load(model or default_model()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, CHUNK_BYTES):
            text = chunk.column("text")
            # The model writes a space as its own sign, and puts one before every text.
            plain = pc.replace_substring(text, SPACE, " ")
            ready = pc.if_else(pc.equal(plain, ""), "", pc.binary_join_element_wise(" ", plain, ""))
            ids, bounds = shared.value.encode(ready)
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), lists], ["doc_id", "ids"])

    return ids_and_texts(docs).mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids, text) from (doc_id, ids): the pieces joined, bytes put together, the added space removed.

    Bytes that are no UTF-8 become replacement characters; null ids give an empty text.
    """
    library = sentencepiece.SentencePieceProcessor(model_file=model or default_model())
    count = library.get_piece_size()
    written = [
        bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
        else b"" if library.is_control(i) else library.id_to_piece(i).replace(SPACE, " ").encode()
        for i in range(count)
    ]
    shared = encoded.sparkSession.sparkContext.broadcast(pa.array(written, pa.binary()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_AT_ONCE):
                part = batch.slice(start, DECODED_AT_ONCE)
                ids = part.column("ids")
                data, bounds = text_bytes(shared.value.take(ids.flatten()))
                edges = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
                whole, at = data.tobytes(), bounds[edges].tolist()
                texts = [whole[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(at, at[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of all documents, with a digest of the text that they decode to."""
    decoded = decode(encode(documents(spark, tables_dir)))
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), F.sha2("text", 256).alias("decoded_sha256"))
