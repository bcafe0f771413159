"""Publish late trips month by month, each batch only after it passed the quality checks.

All late rows that arrived in one calendar month are a batch. A trip is published with the first passing
batch that sends it. So whether a batch's trip is new follows from the months it was sent in and from the
verdicts on these months, and no batch has to be compared with the trips published before.

Batches are checked together, as if all of them passed. That holds up to the first failing one; the batches
behind it are checked again without it. Verdicts take effect with one small file, which is written after the
trips they are about. Readers follow these files, so they see a batch whole or not at all, and a
run that stopped part-way goes on behind the last verdict.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabstar.operators.extract import parse_timestamps, typed_columns
from cabstar.operators.keys import with_offset_key
from cabstar.plans.quality import FAIL, quality_reports_by
from cabstar.schema import RAW_COLUMNS, STAGED_COLUMNS, STAGED_SCHEMA
from cabstar.session import path_exists, read_marker, write_marker
from cabstar.sources.files import parquet_sink

BATCH = "batch_month"
BATCH_SCHEMA = f"{BATCH} date, records long, new_trips long, overall_score double, status string, published_trips long"
_MONTHS = T.StructField("months", T.ArrayType(T.DateType()))
SENT_SCHEMA = T.StructType(STAGED_SCHEMA.fields + [_MONTHS])
BATCH_TRIPS_SCHEMA = T.StructType(STAGED_SCHEMA.fields + [T.StructField(BATCH, T.DateType())])


class AuditedPublication:
    """Late trips under ``root``, published next to the trips staged at ``staged_path``.

    ``published_trips`` and ``held_trips`` hold one folder per batch month, and ``quality`` one JSON report per
    checked batch. Everything belongs to one state of the late rows; use a new ``root`` for another.
    """

    def __init__(self, spark: SparkSession, staged_path: str, root: str):
        self.spark = spark
        self.staged_path = staged_path
        self.root = root

    def _sent_trips(self, late: DataFrame) -> DataFrame:
        """The distinct late trips that are not staged, with a trip_id and the ``months`` they were sent in."""
        path, marker = f"{self.root}/sent_trips", f"{self.root}/_SENT"
        if not path_exists(self.spark, marker):
            distinct_path = f"{self.root}/distinct_late_trips"
            month = F.trunc(F.to_date("arrived_at"), "month").alias("month")
            parquet_sink(parse_timestamps(late.select(*typed_columns(), month)).groupBy(*RAW_COLUMNS).agg(
                F.collect_set("month").alias("months")), distinct_path)
            # Stored first, so that its size decides how it is joined.
            distinct = self.spark.read.parquet(distinct_path)
            staged = self.spark.read.parquet(self.staged_path)

            def same(left: DataFrame, right: DataFrame) -> list:
                return [left[c].eqNullSafe(right[c]) for c in RAW_COLUMNS]

            known = staged.select(RAW_COLUMNS).join(distinct, same(staged, distinct), "left_semi")
            unknown = distinct.join(known, same(distinct, known), "left_anti")
            last_id = staged.agg(F.coalesce(F.max("trip_id"), F.lit(-1))).first()[0]
            parquet_sink(with_offset_key(unknown, "trip_id", last_id), path)
            write_marker(self.spark, marker)
        return self.spark.read.schema(SENT_SCHEMA).parquet(path)

    def _verdicts(self) -> dict[str, dict]:
        """By batch month: new_trips, overall_score and status, a few numbers for each calendar month."""
        return json.loads(read_marker(self.spark, f"{self.root}/verdicts-{self._rounds()}") or "{}")

    def _rounds(self) -> int:
        """How many times verdicts were written; each time into a new file that repeats the earlier ones."""
        count = 0
        while path_exists(self.spark, f"{self.root}/verdicts-{count + 1}.done"):
            count += 1
        return count

    def _note(self, verdicts: dict[str, dict]) -> None:
        number = self._rounds() + 1
        write_marker(self.spark, f"{self.root}/verdicts-{number}", json.dumps(verdicts))
        write_marker(self.spark, f"{self.root}/verdicts-{number}.done")

    def run(self, late: DataFrame) -> DataFrame:
        """Check and publish every batch of ``late`` that has no verdict yet; one row per batch.

        A failing batch is held back and does not stop later ones; its trips are published if a later passing
        batch sends them again. Rows without ``arrived_at`` belong to no batch.
        """
        sent = self._sent_trips(late)
        months = late.groupBy(F.trunc(F.to_date("arrived_at"), "month").alias("month")).agg(F.count(F.lit(1)).alias("records"))
        # One row per calendar month.
        records = {str(row.month): row.records for row in months.where("month IS NOT NULL").orderBy("month").collect()}
        verdicts = self._verdicts()
        while open_batches := [month for month in records if month not in verdicts]:
            verdicts |= self._judge(sent, open_batches, [m for m, v in verdicts.items() if v["status"] not in (None, FAIL)])
            self._note(verdicts)
        rows, published = [], self.spark.read.parquet(self.staged_path).count()
        for month, count in records.items():
            verdict = verdicts[month]
            published += verdict["new_trips"] if verdict["status"] != FAIL else 0
            rows.append((month, count, verdict["new_trips"], verdict["overall_score"], verdict["status"], published))
        return self.spark.createDataFrame(rows, BATCH_SCHEMA.replace("date", "string", 1)).withColumn(BATCH, F.to_date(BATCH))

    def _judge(self, sent: DataFrame, open_batches: list[str], passed: list[str]) -> dict[str, dict]:
        """Verdicts on the open batches up to the first failing one, whose trips and reports are stored."""
        def dates(months: list[str]):
            return F.array(*(F.lit(month) for month in months)).cast("array<date>")

        new = (sent.where(~F.arrays_overlap("months", dates(passed)))
               .withColumn(BATCH, F.array_min(F.array_intersect("months", dates(open_batches)))).where(F.col(BATCH).isNotNull()))
        reports = quality_reports_by(new, BATCH)
        trips = F.col("profile.total_trips").alias("new_trips")
        found = {str(row[BATCH]): row.asDict() for row in reports.select(BATCH, trips, "overall_score", "status").collect()}
        failing = [month for month in open_batches if month in found and found[month]["status"] == FAIL][:1]
        judged = open_batches[:open_batches.index(failing[0]) + 1] if failing else open_batches

        def store(writer, folder: str, kind: str) -> None:
            # Replaces only these months, which an earlier run may have left unfinished.
            getattr(writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH), kind)(f"{self.root}/{folder}")

        for folder, batches in (("published_trips", [m for m in judged if m not in failing]), ("held_trips", failing)):
            if batches:
                store(new.where(F.col(BATCH).isin(batches)).select(*STAGED_COLUMNS, BATCH).write, folder, "parquet")
        store(reports.where(F.col(BATCH).isin(judged)).coalesce(1).write, "quality", "json")
        nothing = {"new_trips": 0, "overall_score": None, "status": None}
        return {month: {name: found.get(month, nothing)[name] for name in nothing} for month in judged}

    def _stored(self, folder: str, held: bool) -> DataFrame:
        batches = [m for m, v in self._verdicts().items() if v["status"] and (v["status"] == FAIL) == held]
        if not batches:
            return self.spark.createDataFrame([], BATCH_TRIPS_SCHEMA)
        return self.spark.read.schema(BATCH_TRIPS_SCHEMA).parquet(f"{self.root}/{folder}").where(F.col(BATCH).isin(batches))

    def published(self) -> DataFrame:
        """What readers may see: the staged trips and the late trips of all passing batches."""
        staged = self.spark.read.parquet(self.staged_path).select(STAGED_COLUMNS)
        return staged.unionByName(self._stored("published_trips", held=False).select(STAGED_COLUMNS))

    def held(self) -> DataFrame:
        """The trips of failing batches with their ``batch_month``."""
        return self._stored("held_trips", held=True)
