"""Sets of tables that are usually read in the same jobs: candidates for joining once and storing.

A set belongs to its least-read table. Each job therefore sends every table it
read, along with only those of its tables that are read more often. Much-read
tables get short lists, which repeat from job to job and are added up before
they are shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlescope.functions.names import log_table_family, qualified_name
from idlescope.sources.jobs_table import latest_job_versions

JOB_PARTS = 32  # parts into which the jobs of one table are split when its count is looked up


def tables_read() -> Column:
    """Distinct families that a job read, as dotted names; the table it wrote is left out."""
    others = F.filter("referenced_tables", lambda t: t.isNotNull() & ~t.eqNullSafe(F.col("destination_table")))
    names = F.transform(others, lambda t: qualified_name(t["project_id"], t["dataset_id"], log_table_family(t["table_id"])))
    return F.array_distinct(F.filter(names, lambda name: name.isNotNull()))


def read_together(job_log: DataFrame, min_jobs: int = 5) -> DataFrame:
    """Sets of two or more tables that at least ``min_jobs`` jobs read together.

    A set is left out if all its jobs also read some further table, as the
    larger set says more. ``share`` is the part of the jobs of the set's
    least-read table that read the whole set.
    """
    reads = latest_job_versions(job_log).select("job_id", F.explode_outer(tables_read()).alias("name")).where(F.col("name").isNotNull())
    part = F.pmod(F.xxhash64("job_id"), F.lit(JOB_PARTS))
    counts = (reads.groupBy("name").agg(F.count(F.lit(1)).alias("reads")).where(F.col("reads") >= min_jobs)
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(JOB_PARTS - 1)).cast("array<bigint>"))))
    # Most-read tables first. Equal sets of tables are added up before they are taken apart.
    table = F.struct((-F.col("reads")).alias("order"), "name")
    sets = (reads.withColumn("part", part).join(counts, ["name", "part"])
            .groupBy("job_id").agg(F.sort_array(F.collect_list(table))["name"].alias("names"))
            .groupBy("names").agg(F.count(F.lit(1)).alias("jobs")))
    # The digests of different sets, combined by XOR, tell which jobs stand behind a result.
    by_table = (sets.select("names", "jobs", F.xxhash64("names").alias("digest"), F.xxhash64(F.lit(1), "names").alias("digest2"),
                            F.posexplode("names").alias("place", "name"))
                .groupBy("name", F.slice("names", F.lit(1), F.col("place")).alias("others"))
                .agg(F.sum("jobs").alias("jobs"), F.bit_xor("digest").alias("digest"), F.bit_xor("digest2").alias("digest2")))

    def largest_sets(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        names = sorted({name for row in rows for name in row["others"]})
        bit = {name: 1 << i for i, name in enumerate(names)}
        baskets = [(sum(bit[name] for name in row["others"]), row["jobs"], row["digest"], row["digest2"]) for row in rows]
        found = [{"tables": sorted([rows[0]["name"], *(name for name in names if bit[name] & common)]), "jobs": sum(b[1] for b in having),
                  "reads": sum(row["jobs"] for row in rows), "digest": _xor(b[2] for b in having), "digest2": _xor(b[3] for b in having)}
                 for common, having in _closed_sets(baskets, len(names), min_jobs)]
        return pa.Table.from_pylist(found, pa.schema({"tables": pa.list_(pa.string())} | dict.fromkeys(("jobs", "reads", "digest", "digest2"), pa.int64())))

    found = by_table.groupBy("name").applyInArrow(largest_sets, "tables array<string>, jobs long, reads long, digest long, digest2 long")
    # Of the sets with the same jobs, the largest has all that those jobs have in common.
    whole = found.groupBy("digest", "digest2", "jobs").agg(F.max_by(F.struct("tables", "reads"), F.size("tables")).alias("set"))
    return whole.where(F.size("set.tables") > 1).select("set.tables", "jobs", (F.col("jobs") / F.col("set.reads")).alias("share"))


def _xor(digests: Iterator[int]) -> int:
    total = 0
    for digest in digests:
        total ^= digest
    return total


def _closed_sets(baskets: list[tuple], n_names: int, min_jobs: int) -> Iterator[tuple[int, list[tuple]]]:
    """Each set of bits that is all that some baskets have in common, with those baskets, if they stand for enough jobs.

    A set is only extended by bits above the last one added, and an extension
    that brings in a lower bit is dropped: it is reached by way of that bit.
    """
    def common(having: list[tuple]) -> int:
        shared = having[0][0]
        for basket in having:
            shared &= basket[0]
        return shared

    waiting = [(common(baskets), baskets, 0)]
    while waiting:
        shared, having, first = waiting.pop()
        yield shared, having
        for i in range(first, n_names):
            if shared >> i & 1:
                continue
            extended = [basket for basket in having if basket[0] >> i & 1]
            if sum(basket[1] for basket in extended) >= min_jobs:
                larger = common(extended)
                if not (larger ^ shared) & ((1 << i) - 1):
                    waiting.append((larger, extended, i + 1))
