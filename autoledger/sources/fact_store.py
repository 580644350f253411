"""The sales fact as a Parquet table partitioned by sale month, upserted in place.

Only the months present in a delta are read and rewritten: the new contents of
those months are first written in full to a staging folder, marked complete,
and then swapped in with a dynamic partition overwrite and recorded as done. A
run that stops part way is recovered by redoing the swap from the complete
staging copy (or, when the staging copy is incomplete, by starting the load
again; the fact itself is untouched until the swap). Months not in the delta
are never touched. Staging copies left by interrupted runs stay under
``{path}_staging/`` for an operator to clear.

The high-water mark is kept as each month's largest ``loaded_at`` in a small
file beside the data, set in full by a full refresh and updated from the staged
months by a swap, so finding it reads one file instead of the fact's whole
``loaded_at`` column. Only a missing file or an unfinished swap falls back to
that scan.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.operators.incremental import (
    DuplicateDeltaKeys,
    has_repeated_keys,
    high_water_mark,
    pending_delta,
    upsert_by_key,
)
from pyspark.sql.types import StringType, StructField, StructType

from autoledger.schemas import FACT_COLUMNS, FACT_SCHEMA
from autoledger.sources.files import list_partition_values, path_exists, read_text_file, remove_own_path, write_text_file
from autoledger.sources.tables import STORED, counted_write

PARTITION = "sale_month"
STORED_SCHEMA = StructType(list(FACT_SCHEMA.fields) + [StructField(PARTITION, StringType())])


def with_sale_month(df: DataFrame) -> DataFrame:
    return df.select(*FACT_COLUMNS).withColumn(PARTITION, F.date_format(F.trunc("sale_date", "month"), "yyyy-MM"))


def month_marks(stored: DataFrame) -> dict[str, str]:
    """Largest ``loaded_at`` per sale month (ISO text), from the month column and ``loaded_at`` only.

    One row per calendar month comes back to the driver.
    """
    rows = stored.groupBy(PARTITION).agg(F.max("loaded_at").alias("mark")).collect()
    return {r[PARTITION]: r["mark"].isoformat() for r in rows if r["mark"] is not None}


@dataclass
class FactStore:
    spark: SparkSession
    path: str
    # Staging copies written by this object, the only ones it may delete once swapped in.
    _staged_here: set[str] = field(default_factory=set, repr=False)
    # The delta that replaced_by looked up last and its months, so that its upsert need not look them up again.
    _looked_up: tuple[DataFrame, list[str]] | None = field(default=None, repr=False)

    @property
    def _swap_marker(self) -> str:
        return f"{self.path}/_swap_pending.json"

    @property
    def _done_marker(self) -> str:
        return f"{self.path}/_swap_done.json"

    @property
    def _marks_file(self) -> str:
        return f"{self.path}/_month_marks.json"

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(STORED_SCHEMA).parquet(self.path)

    def _read_marks(self) -> dict[str, str] | None:
        """The stored marks; None when the file is missing or unreadable, and the fact must be scanned."""
        text = read_text_file(self.spark, self._marks_file)
        try:
            return None if text is None else json.loads(text)["months"]
        except (ValueError, KeyError, TypeError):
            return None

    def _write_marks(self, marks: dict[str, str]) -> None:
        write_text_file(self.spark, self._marks_file, json.dumps({"months": marks}, sort_keys=True))

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/_SUCCESS") or path_exists(self.spark, self._swap_marker)

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], FACT_SCHEMA)
        return self._stored().select(*FACT_COLUMNS)

    def read_months(self, months: list[str]) -> DataFrame:
        """Fact rows of the given ``yyyy-MM`` sale months only (partition-pruned scan)."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], FACT_SCHEMA)
        return self._stored().where(F.col(PARTITION).isin(months)).select(*FACT_COLUMNS)

    def replace(self, rows: DataFrame) -> int:
        """Full refresh: the fact becomes exactly ``rows``."""

        def write(d: DataFrame) -> None:
            with_sale_month(d).write.mode("overwrite").options(**STORED).partitionBy(PARTITION).parquet(self.path)

        self._looked_up = None
        written = counted_write(rows, write)
        self._write_marks(month_marks(self._stored()))
        return written

    def mark(self) -> dt.datetime | None:
        """The fact's largest ``loaded_at``, or None for a missing or empty fact.

        Read from the month marks file; when the file is missing (a fact written
        before marks were kept) it is rebuilt by one scan. While a swap is
        unfinished the swapped months may be ahead of the file, so the fact is
        scanned instead.
        """
        if not path_exists(self.spark, self.path):
            return None
        if self.swap_pending():
            return high_water_mark(self.read())
        marks = self._read_marks()
        if marks is None:
            marks = month_marks(self._stored())
            self._write_marks(marks)
        return max((dt.datetime.fromisoformat(v) for v in marks.values()), default=None)

    def _pending(self) -> dict | None:
        """The marker of an upsert that was staged but not yet swapped in, if any."""
        text = read_text_file(self.spark, self._swap_marker)
        if text is None:
            return None
        pending = json.loads(text)
        done = read_text_file(self.spark, self._done_marker)
        if done is not None and json.loads(done)["staging"] == pending["staging"]:
            return None
        return pending

    def swap_pending(self) -> bool:
        """True when a previous upsert staged its months but did not finish swapping them in."""
        return self._pending() is not None

    def recover(self) -> bool:
        """Finish an interrupted upsert from its complete staging copy; True if one was finished."""
        pending = self._pending()
        if pending is None:
            return False
        self._swap_in(pending["staging"], pending["months"])
        return True

    def _swap_in(self, staging: str, months: list[str]) -> None:
        """Swap the staged months in, then record the swap as done.

        A dynamic overwrite only replaces the months it writes rows for, so a
        touched month the upsert left with no rows (its only keys came back
        dated in another month) is overwritten with an empty frame.

        Redoing the swap is harmless (it rewrites the same months), so a crash
        before the done record only repeats it. A staging copy left by an
        earlier, interrupted process is kept; only this object's own copies are
        deleted once swapped in.
        """
        self._looked_up = None
        staged = self.spark.read.schema(STORED_SCHEMA).parquet(staging)
        (
            staged.write.mode("overwrite")
            .options(**STORED)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
            .parquet(self.path)
        )
        staged_months = {m for (m,) in list_partition_values(self.spark, staging, [PARTITION])}
        emptied = sorted(set(months) - staged_months)
        for month in emptied:
            empty = self.spark.createDataFrame([], FACT_SCHEMA)
            empty.write.mode("overwrite").parquet(f"{self.path}/{PARTITION}={month}")
        # The swapped months were rewritten whole from the staging copy, so their
        # marks come from it; a crash before the done record redoes this update.
        marks = self._read_marks()
        if marks is not None:
            marks.update(month_marks(staged))
            for month in emptied:
                marks.pop(month, None)
            self._write_marks(marks)
        write_text_file(self.spark, self._done_marker, json.dumps({"staging": staging}))
        if staging in self._staged_here:
            remove_own_path(self.spark, staging)
            self._staged_here.discard(staging)

    def _touched_months(self, delta: DataFrame) -> list[str]:
        """Months holding a delta row or a fact row with one of the delta's keys.

        A key's month normally follows from its sale date, but a matched key must
        replace every fact row with that key wherever it lies, so the fact's key
        column (and its partition value; nothing else is read) is semi-joined
        with the delta's keys. The result has one value per calendar month.
        """
        keys = delta.select("sale_id").distinct()
        stored = self._stored() if path_exists(self.spark, self.path) else None
        months = delta.select(PARTITION)
        if stored is not None:
            months = months.unionByName(stored.select("sale_id", PARTITION).join(keys, "sale_id", "left_semi").select(PARTITION))
        return sorted(r[PARTITION] for r in months.distinct().collect())

    def replaced_by(self, delta: DataFrame) -> DataFrame:
        """The fact rows that an upsert of ``delta`` would replace; reads only the months that hold any."""
        months = self._touched_months(with_sale_month(delta))
        self._looked_up = delta, months
        return self.read_months(months).join(delta.select("sale_id"), "sale_id", "left_semi")

    def stage_upsert(self, delta: DataFrame) -> str | None:
        """Write the new contents of the delta's months to a staging copy and mark it complete.

        Raises ``DuplicateDeltaKeys`` (writing nothing) when the delta repeats a
        key. Returns the staging folder, or None for an empty delta. The fact
        itself is not touched until ``recover`` swaps the copy in.
        """
        looked_up, self._looked_up = self._looked_up, None
        known = looked_up[1] if looked_up and looked_up[0] is delta else None
        # The delta is read four times below: for repeated keys, months, keys and rows. A caller may hold it already.
        held, delta = delta.is_cached, with_sale_month(delta)
        if not held:
            delta.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if has_repeated_keys(delta):
                raise DuplicateDeltaKeys("the delta holds a sale_id more than once; nothing was written")
            months = self._touched_months(delta) if known is None else known
            if not months:
                return None
            merged = with_sale_month(upsert_by_key(self.read_months(months), delta))
            staging = f"{self.path}_staging/{uuid.uuid4().hex}"
            self._staged_here.add(staging)
            merged.write.mode("overwrite").options(**STORED).partitionBy(PARTITION).parquet(staging)
        finally:
            if not held:
                delta.unpersist()
        write_text_file(self.spark, self._swap_marker, json.dumps({"staging": staging, "months": months}))
        return staging

    def upsert(self, delta: DataFrame) -> bool:
        """Replace the fact rows whose ``sale_id`` is in ``delta`` and add the delta rows.

        Raises ``DuplicateDeltaKeys`` (leaving the fact unchanged) when the delta
        repeats a key. Returns whether any month was rewritten.
        """
        if self.stage_upsert(delta) is None:
            return False
        return self.recover()

    def load_incremental(self, keyed: DataFrame) -> bool:
        """Apply the keyed rows loaded after the current mark (all rows for an empty fact)."""
        if self.swap_pending():
            self.recover()
        return self.upsert(pending_delta(keyed, self.mark()))
