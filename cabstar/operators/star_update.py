"""Bring a star up to date with new trips, leaving every stored row as it is.

An update writes only what is new, into a folder of its own: the dimension rows for natural
keys the star lacks, keyed above all keys in use, and the fact rows of the new trips. A small
marker then names the finished updates, so readers see an update whole or not at all, and one
that stopped part-way is written again. The stored tables are never rewritten; a
table is its first rows and those of all finished updates.

A dimension may be as large as the trips. Only its rows with a key among the new trips are
looked up, by a semi-join that ships the new keys to the dimension when they are few.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.operators.keys import with_offset_key
from cabstar.operators.star import (DIMENSION_BUILDERS, DIMENSIONS, Dimension, TripStar, fact_from_keyed, key_trips,
                                    wide_from_keyed)
from cabstar.schema import DIMENSION_COLUMNS, STAR_TABLES
from cabstar.session import read_marker, write_marker
from cabstar.sources.catalog import create_database, quoted
from cabstar.sources.files import parquet_sink


class UpdatedStar:
    """A star and the updates made to it under ``root``."""

    def __init__(self, star: TripStar, root: str):
        self.star, self.root, self.spark = star, root, star.spark

    def _state(self) -> dict:
        noted = read_marker(self.spark, f"{self.root}/_UPDATES")
        return json.loads(noted) if noted else {"updates": [], "top_keys": {}, "through": 0}

    @property
    def through(self) -> int:
        """The last load batch whose trips the star holds."""
        return self._state()["through"]

    def _paths(self, name: str) -> list[str]:
        first = self.star.layout.keyed if name == "trips_keyed" else self.star.layout.table(name)
        return [first, *(f"{self.root}/{update}/{name}" for update in self._state()["updates"])]

    def table(self, name: str) -> DataFrame:
        """One of the eight tables, or ``trips_keyed``, with the rows of all updates."""
        first, *updates = self._paths(name)
        stored = self.spark.read.parquet(first)
        return self.spark.read.schema(stored.schema).parquet(first, *updates)

    def wide(self) -> DataFrame:
        return wide_from_keyed(self.table("trips_keyed"))

    def _extend(self, dim: Dimension, trips: DataFrame, folder: str, top: int | None) -> tuple[DataFrame, int]:
        """Write the rows that ``dim`` lacks for ``trips``. Returns its rows for these trips and its largest key."""
        def same(left: DataFrame, right: DataFrame) -> list:
            return [left[c].eqNullSafe(right[c]) for c in dim.natural_key]

        current, wanted = self.table(dim.name), DIMENSION_BUILDERS[dim.name](trips)
        if top is None:
            top = current.agg(F.coalesce(F.max(dim.key), F.lit(-1))).first()[0]
        keys = wanted.select(*dim.natural_key)
        parquet_sink(current.join(keys, same(current, keys), "left_semi"), f"{folder}/known/{dim.name}")
        known = self.spark.read.schema(current.schema).parquet(f"{folder}/known/{dim.name}")
        missing = wanted.join(known, same(wanted, known), "left_anti")
        parquet_sink(with_offset_key(missing, dim.key, top).select(DIMENSION_COLUMNS[dim.name]), f"{folder}/{dim.name}")
        added = self.spark.read.schema(current.schema).parquet(f"{folder}/{dim.name}")
        return known.unionByName(added), added.agg(F.coalesce(F.max(dim.key), F.lit(top))).first()[0]

    def add_trips(self, trips: DataFrame, through: int, parallel_jobs: int = 4) -> None:
        """Add staged ``trips`` that the star does not hold yet, the last of load batch ``through``."""
        state = self._state()
        update = f"update-{len(state['updates']) + 1:06d}"
        folder = f"{self.root}/{update}"
        with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
            running = {dim.name: pool.submit(self._extend, dim, trips, folder, state["top_keys"].get(dim.name)) for dim in DIMENSIONS}
            extended = {name: future.result() for name, future in running.items()}
        keyed = key_trips(trips, {name: rows for name, (rows, _) in extended.items()})
        parquet_sink(keyed.sortWithinPartitions("tpep_pickup_datetime"), f"{folder}/trips_keyed")
        parquet_sink(fact_from_keyed(self.spark.read.schema(keyed.schema).parquet(f"{folder}/trips_keyed")), f"{folder}/fact_table")
        write_marker(self.spark, f"{self.root}/_UPDATES", json.dumps({
            "updates": [*state["updates"], update], "through": through,
            "top_keys": {name: top for name, (_, top) in extended.items()}}))

    def register(self, database: str, location: str | None = None) -> None:
        """Make the eight updated tables available in the catalog as views in ``database``.

        The fact table comes last, so its keys can always be looked up.
        """
        create_database(self.spark, database, location)
        for name in STAR_TABLES:
            parts = " UNION ALL ".join(f"SELECT * FROM parquet.{quoted(path)}" for path in self._paths(name))
            self.spark.sql(f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {parts}")

    def row_counts(self) -> DataFrame:
        """table_name, rows_before (without updates), rows_added and rows_after of the eight tables."""
        rows = []
        for name in STAR_TABLES:
            before, after = self.star.table(name).count(), self.table(name).count()
            rows.append((name, before, after - before, after))
        return self.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")
