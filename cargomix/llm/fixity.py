"""Integrity checks across WARC archive replicas using Merkle trees.

Each leaf covers a fixed byte range of an archive and hashes the records that start in it. Nodes
are keyed by offset rather than record number, so a missing or unreadable record affects only one
branch and the others remain comparable. The audit compares the roots first, then descends only
into the children of mismatched nodes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    lower,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from cargomix.functions.numbers import coalesce_zero
from cargomix.llm.warc import read_records
from cargomix.operators.lookups import join_lookup
from cargomix.workspace import materialize, materialize_with_metrics


def audit_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Return the ``MerkleForest.damage`` report for replicas that should hold the same archives.

    ``replica_dirs`` maps each replica name to its directory.
    """
    records = {
        replica: read_records(spark, path) for replica, path in replica_dirs.items()
    }
    return MerkleForest.build(records).damage()


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per archive and replica.

    ``levels`` is ordered from the leaves (offset ranges) to the roots. Each level has ``replica``,
    ``archive``, a ``node`` index and its ``digest``. Each row of ``records`` has its leaf ``node``.
    """

    replicas: list[str]
    records: DataFrame
    levels: list[DataFrame]
    fanout_bits: int

    @classmethod
    def build(
        cls,
        records: Mapping[str, DataFrame],
        range_bits: int = 16,
        fanout_bits: int = 4,
    ) -> MerkleForest:
        """Build the trees from ``read_records`` output keyed by replica name.

        Each leaf covers ``2 ** range_bits`` bytes and each node has up to ``2 ** fanout_bits``
        children, which bounds the size of every hashed group.
        """
        replica_dfs = (
            df.withColumn("replica", lit(replica)) for replica, df in records.items()
        )
        all_records, metrics = materialize_with_metrics(
            reduce(DataFrame.union, replica_dfs).withColumn(
                "node", shiftright("offset", range_bits)
            ),
            "records",
            last_range=coalesce_zero(F.max("node")),
        )
        levels = [_hash_child_nodes(all_records, col("node"), "offset")]
        for _ in range(0, metrics["last_range"].bit_length(), fanout_bits):
            levels.append(
                _hash_child_nodes(levels[-1], shiftright("node", fanout_bits), "node")
            )
        return cls(list(records), all_records, levels, fanout_bits)

    def roots(self) -> DataFrame:
        """Return the hex-encoded ``root`` hash for each ``replica`` and ``archive``."""
        return self.levels[-1].select(
            "replica", "archive", lower(F.hex("digest")).alias("root")
        )

    def mismatching_ranges(self) -> DataFrame:
        """Return the ``archive`` and ``node`` of each offset range that differs across replicas."""
        mismatches = self._disagreeing(self.levels[-1], "node")
        for level in reversed(self.levels[:-1]):
            with_parent = level.withColumn(
                "parent", shiftright("node", self.fanout_bits)
            )
            parents = mismatches.withColumnRenamed("node", "parent")
            children = join_lookup(
                with_parent, parents, ["archive", "parent"], "left_semi"
            )
            mismatches = self._disagreeing(children, "node")
        return mismatches

    def damage(self) -> DataFrame:
        """Return one row per faulty copy of a record.

        Each row has ``archive``, ``offset``, ``length``, ``url`` and ``replica``. ``fault`` is
        ``missing`` if the replica has no record at that offset, ``unreadable`` if it cannot be
        read, ``altered`` if it differs from the majority of readable copies, or ``disputed`` if
        there is no majority. ``repair_from`` names a replica holding the majority version. Empty
        directories and archives that are identical across all replicas produce no rows.
        """
        ranges = self.mismatching_ranges()
        candidates = join_lookup(self.records, ranges, ["archive", "node"], "left_semi")
        copies = sort_array(
            collect_list(struct("replica", "readable", "digest", "length"))
        )
        mismatches = self._disagreeing(
            candidates, "offset", copies.alias("copies"), F.max("url").alias("url")
        )

        readable_copies = F.filter("copies", lambda copy: copy.readable)

        def has_majority(copy: Column) -> Column:
            matching_copies = F.filter(
                readable_copies, lambda other: other.digest == copy.digest
            )
            return 2 * size(matching_copies) > size(readable_copies)

        majority_copy = get(F.filter(readable_copies, has_majority), 0)
        replica_copy = get(
            F.filter("copies", lambda copy: copy.replica == col("replica")), 0
        )
        fault = (
            when(replica_copy.isNull(), "missing")
            .when(~replica_copy.readable, "unreadable")
            .when(majority_copy.isNull(), "disputed")
            .when(replica_copy.digest != majority_copy.digest, "altered")
        )
        report_df = mismatches.withColumn(
            "replica", explode(lit(self.replicas))
        ).select(
            "archive",
            "offset",
            coalesce(majority_copy.length, replica_copy.length).alias("length"),
            "url",
            "replica",
            fault.alias("fault"),
            majority_copy.replica.alias("repair_from"),
        )
        return report_df.dropna(subset="fault")

    def _disagreeing(
        self, rows: DataFrame, position_col: str, *extra_aggs: Column
    ) -> DataFrame:
        """Return positions that are missing from a replica or whose digests differ."""
        is_mismatch = (count("*") < len(self.replicas)) | (
            F.min("digest") != F.max("digest")
        )
        comparison_df = rows.groupBy("archive", position_col).agg(
            is_mismatch.alias("differs"), *extra_aggs
        )
        return comparison_df.filter("differs").drop("differs")


def _hash_child_nodes(
    children: DataFrame, parent: Column, position_col: str
) -> DataFrame:
    """Hash each parent's ordered child digests with their positions and position column name."""
    sorted_children = sort_array(collect_list(struct(position_col, "digest")))
    digest = unhex(sha2(to_json(sorted_children), 256))
    level = children.groupBy("replica", "archive", parent.alias("parent")).agg(digest)
    return materialize(
        level.toDF("replica", "archive", "node", "digest"), "merkle-level"
    )
