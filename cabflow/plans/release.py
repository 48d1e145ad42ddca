"""Letting monthly deliveries into the published trip fact only if enough of their rows are usable.

Each service has a store of the deliveries let in so far and its part of the
published fact. A delivery that passes is written to the store once. The part
is a view of the stored trips, less the repeats: rows that another row of their
trip key goes before. A small table lists the deliveries that count and their
repeats, and the list with the new delivery takes the place of the one before
at one moment. A delivery therefore costs about what it brings, however much is
published already. A delivery that fails is put aside as it came, and neither
store nor fact changes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.cleaning import drop_null_vendor, known_zones
from cabflow.plans.merge import with_zones
from cabflow.plans.models import SERVICE_LABELS, staging_source, survivor_order, typed_staging
from cabflow.schemas import FACT_COLUMNS
from cabflow.session import table_dir
from cabflow.sinks.catalog import publish_table, shown_table

MIN_USABLE_SHARE = 0.5
_AUDIT = "service_type string, source_file string, attempt int, rows bigint, usable_rows bigint, published boolean, fact_rows bigint"

# A line without a row_id says that its delivery counts; the others name the repeats.
_LISTED = "source_file string, delivery string, month int, row_id bigint"
_TRIP = ["vendorid", "pickup_datetime"]


def stored_trips(raw: DataFrame, service: str, zones: DataFrame) -> DataFrame:
    """Every raw row with a vendor as a trip, with its survivor order, pickup month and a number of its own."""
    source = drop_null_vendor(staging_source(raw, service)).withColumns(
        {"service_type": F.lit(SERVICE_LABELS[service]), "_order": survivor_order()}
    )
    month = F.year("pickup_datetime") * 100 + F.month("pickup_datetime")
    return with_zones(typed_staging(source, ("service_type", "_order")), zones).withColumns(
        # Half as many bytes of each key are stored.
        {"tripid": F.unhex("tripid"), "month": F.coalesce(month, F.lit(0)), "row_id": F.monotonically_increasing_id()}
    )


def repeats(trips: DataFrame, scratch: str) -> DataFrame:
    """Stored trips of the fact that another row of their key goes before; of equal rows one stays.

    Only keys are exchanged to find the repeated ones. These are written to
    ``scratch``, so that Spark knows how few they are when it looks up their rows.
    """
    keys = trips.groupBy(*_TRIP).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    keys.select(*[F.col(c).alias(f"_{c}") for c in _TRIP]).write.mode("overwrite").parquet(scratch)
    alike = F.col("vendorid").eqNullSafe(F.col("_vendorid")) & F.col("pickup_datetime").eqNullSafe(F.col("_pickup_datetime"))
    rows = trips.join(trips.sparkSession.read.parquet(scratch), alike, "left_semi")
    first = rows.groupBy(*_TRIP).agg(F.min(F.struct("_order", "delivery", "row_id")).alias("_first"))
    stay = first.select("_first.delivery", "_first.row_id")
    return rows.where("in_fact").select("delivery", "month", "row_id").join(stay, ["delivery", "row_id"], "left_anti")


def usable_rows(raw: DataFrame, zones: DataFrame) -> tuple[int, int]:
    """All rows, and those with a vendor that start and end in known zones."""
    known = known_zones(zones).select(F.col("locationid").alias("_zone")).distinct()
    starts, ends = known.withColumnRenamed("_zone", "_start"), known.withColumnRenamed("_zone", "_end")
    placed = raw.join(starts, raw["PULocationID"] == F.col("_start"), "left").join(
        ends, raw["DOLocationID"] == F.col("_end"), "left"
    )
    usable = F.col("VendorID").isNotNull() & F.col("_start").isNotNull() & F.col("_end").isNotNull()
    return tuple(placed.agg(F.count(F.lit(1)), F.count_if(usable)).first())


@dataclass
class FactRelease:
    """A published trip fact with its stores, refused deliveries and audit, all under one name."""

    spark: SparkSession
    zones: DataFrame
    name: str = "published_trips"
    min_share: float = MIN_USABLE_SHARE

    @property
    def _root(self) -> str:
        return table_dir(self.spark, f"{self.name}_deliveries")

    def part(self, service: str) -> str:
        """Name under which a service's part of the fact is published."""
        return f"{self.name}_{service}"

    def fact(self) -> DataFrame:
        """The published fact as it is now; services without a published delivery have no rows."""
        parts = [self.spark.table(self.part(s)) for s in SERVICE_LABELS if self.spark.catalog.tableExists(self.part(s))]
        if not parts:
            raise LookupError(f"nothing is published under {self.name} yet")
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def _trips(self, service: str) -> str:
        return f"{self._root}/{service}/trips"

    def _listed(self, service: str) -> DataFrame:
        """The deliveries that count and their repeats, as the published part has them now."""
        shown = shown_table(self.spark, self.part(service))
        return self.spark.table(shown) if shown else self.spark.createDataFrame([], _LISTED)

    def _publish(self, raw: DataFrame, service: str, source_file: str) -> None:
        """Store a delivery and show the service's part with it, in place of an earlier one of the same file."""
        trips, delivery = self._trips(service), f"d{uuid.uuid4().hex[:12]}"
        stored_trips(raw, service, self.zones).write.parquet(f"{trips}/delivery={delivery}")
        listed, stored = self._listed(service), self.spark.read.parquet(trips)
        before = [tuple(r) for r in listed.where("row_id IS NULL").collect()]
        replaced = [r[1] for r in before if r[0] == source_file]
        counting = [r for r in before if r[0] != source_file] + [(source_file, delivery, None, None)]
        # Rows repeat each other only within a month of pickups, so other months keep their repeats.
        changed = stored.where(F.col("delivery").isin(delivery, *replaced)).select("month").distinct()
        in_changed = F.col("month").isin([r.month for r in changed.collect()])
        now = stored.where(F.col("delivery").isin([r[1] for r in counting]) & in_changed)
        lines = (
            self.spark.createDataFrame(counting, _LISTED)
            .unionByName(listed.where(F.col("row_id").isNotNull() & ~in_changed))
            .unionByName(repeats(now, f"{self._root}/{service}/repeated"), allowMissingColumns=True)
        )
        columns = ", ".join("lower(hex(tripid)) AS tripid" if c == "tripid" else c for c in FACT_COLUMNS)
        publish_table(lines, self.part(service), f"""
            SELECT {columns} FROM parquet.`{trips}` t
            WHERE in_fact AND delivery IN (SELECT delivery FROM {{stored}} WHERE row_id IS NULL)
            AND NOT EXISTS (SELECT 1 FROM {{stored}} r WHERE r.delivery = t.delivery AND r.row_id = t.row_id)""")
        for old in replaced:
            stored.drop("delivery").limit(0).write.mode("overwrite").parquet(f"{trips}/delivery={old}")

    def size(self, service: str) -> int:
        """Rows of a service's part of the published fact, counted without looking up its repeats."""
        listed = self._listed(service)
        counting = [r.delivery for r in listed.where("row_id IS NULL").collect()]
        if not counting:
            return 0
        stored = self.spark.read.parquet(self._trips(service)).where(F.col("delivery").isin(counting) & F.col("in_fact"))
        return stored.count() - listed.where("row_id IS NOT NULL").count()

    def audit(self) -> DataFrame:
        """One row per delivery in any order."""
        table = f"{self.name}_audit"
        return self.spark.table(table) if self.spark.catalog.tableExists(table) else self.spark.createDataFrame([], _AUDIT)

    def refused(self, service: str) -> DataFrame:
        """Raw rows of the deliveries that were not let in, with file and attempt."""
        return self.spark.read.parquet(f"{self._root}/refused/{service}")

    def deliver(self, raw: DataFrame, service: str, source_file: str) -> bool:
        """Judge one monthly file and publish it if it passes; returns whether it did."""
        label = SERVICE_LABELS[service]
        attempt = self.audit().where((F.col("service_type") == label) & (F.col("source_file") == source_file)).count() + 1
        rows, usable = usable_rows(raw, self.zones)
        passed = usable >= self.min_share * rows
        if passed:
            self._publish(raw, service, source_file)
        else:
            aside = f"{self._root}/refused/{service}/file={source_file}/attempt={attempt}"
            raw.write.mode("overwrite").parquet(aside)
        entry = self.spark.createDataFrame([(label, source_file, attempt, rows, usable, passed, self.size(service))], _AUDIT)
        entry.coalesce(1).write.mode("append").option("path", f"{self._root}/audit").saveAsTable(f"{self.name}_audit")
        return passed
