"""Streaming reports: the same results as the batch reports, kept current
while rows arrive.

Aggregating streams keep their counts in the state store and write the
complete (small) aggregate per micro-batch; the final report is derived from
the last epoch. Row-level streams append through Spark's file sink, whose
commit log makes every row appear once across restarts. The nearest-station
stream writes only the records whose best pair improved (an upsert log) and
resolves the log on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.functions.clock import day_part, valid_clock
from beatlens.functions.dates import parse_report_date
from beatlens.functions.formatting import mean_metres_half_up, metres_as_km_text
from beatlens.operators.nearest import StationSet, key_distance, key_station, key_year, ordering_key, station_candidates
from beatlens.operators.ranking import sort_small, top_n_per_group
from beatlens.plans.day_parts import STREET_PREMISES
from beatlens.plans.distances import assigned_distances, firearm_points
from beatlens.plans.jobs import distinct_jobs
from beatlens.plans.months import TOP_MONTHS
from beatlens.plans.zips import geocode_incidents
from beatlens.sources.csv_text import parse_marked_lines
from beatlens.sources.tables import broadcast_if_bounded
from beatlens.streaming.io import all_epochs, epoch_writer, latest_epoch, run_until_caught_up


def stream_busiest_months(
    spark: SparkSession,
    incidents: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """Running monthly counts of a stream of incidents; returns the busiest
    three months per year over everything consumed so far."""
    d = parse_report_date("date_rptd")
    counts = (
        incidents.select(F.year(d).alias("year"), F.month(d).alias("month"))
        .where(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(F.count("*").alias("crime_total"))
    )
    run_until_caught_up(
        spark,
        counts.writeStream.outputMode("complete").foreachBatch(epoch_writer(out_dir)),
        checkpoint_dir,
        state_partitions,
    )
    current = latest_epoch(spark, out_dir)
    ranked = top_n_per_group(current, "year", [F.col("crime_total").desc(), F.col("month").asc()], TOP_MONTHS, "row_number")
    return ranked.select("year", "month", "crime_total", "row_number")


def stream_day_part_counts(
    spark: SparkSession,
    incidents: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """Running street incidents per part of the day: day_part, n."""
    counts = (
        incidents.where(F.col("premis_cd") == STREET_PREMISES)
        .select(day_part("time_occ").alias("day_part"))
        .where(F.col("day_part").isNotNull())
        .groupBy("day_part")
        .agg(F.count("*").alias("n"))
    )
    run_until_caught_up(
        spark,
        counts.writeStream.outputMode("complete").foreachBatch(epoch_writer(out_dir)),
        checkpoint_dir,
        state_partitions,
    )
    return latest_epoch(spark, out_dir)


def stream_assigned_distance_by_year(
    spark: SparkSession,
    incidents: DataFrame,
    stations: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """Running count and metre sum per report year of firearm distances to
    the assigned station; returns year, mean_distance_km, n."""
    d = assigned_distances(incidents, stations)
    sums = d.groupBy("year").agg(F.count("*").alias("n"), F.sum("distance_m").alias("total_m"))
    run_until_caught_up(
        spark,
        sums.writeStream.outputMode("complete").foreachBatch(epoch_writer(out_dir)),
        checkpoint_dir,
        state_partitions,
    )
    current = latest_epoch(spark, out_dir)
    summary = current.select(
        "year", metres_as_km_text(mean_metres_half_up(F.col("total_m"), F.col("n"))).alias("mean_distance_km"), "n"
    )
    return sort_small(summary, "year")


# An area's six hours are a burst when they hold this many records, and more than usual by three standard deviations.
BURST_LEAST = 3
BURST_SPREAD = 3
USUAL_DAYS = 28


def crime_bursts(counts: DataFrame) -> DataFrame:
    """Bursts among counts per ``area, day, from_hour, n``: also ``usual``, the mean of the same hours on the 28 days before.

    The first 28 days have too few days before them and hold no bursts.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("area", "from_hour").orderBy("number").rangeBetween(-USUAL_DAYS, -1)
    usual = F.coalesce(F.sum("n").over(before), F.lit(0)) / USUAL_DAYS
    known = counts.withColumn("number", number).withColumn("usual", usual)
    begin = counts.agg(F.min(number).alias("begin"))
    late = known.join(F.broadcast(begin), F.col("number") >= F.col("begin") + USUAL_DAYS)
    burst = (F.col("n") >= BURST_LEAST) & (F.col("n") > F.col("usual") + BURST_SPREAD * F.sqrt("usual"))
    return late.where(burst).select("area", "day", "from_hour", "n", "usual")


def stream_crime_bursts(
    spark: SparkSession,
    incidents: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """Areas with unusually many incidents within six hours: area, day, from_hour, n, usual.

    The stream keeps which record numbers each area and six hours have had, so that repeated and re-published rows count
    once however late they come, and writes each of them when it is first seen. Bursts are judged from all of them when
    read: a late row can therefore make a burst, or end one on a later day.
    """
    hour = F.floor(F.substring("time_occ", 1, 2).try_cast("int") / 6) * 6
    timed = incidents.where(valid_clock("time_occ")).select("area", parse_report_date("date_occ").alias("day"), hour.cast("int").alias("from_hour"), "dr_no")
    seen = timed.where("day is not null and dr_no is not null").dropDuplicates()
    run_until_caught_up(
        spark,
        seen.writeStream.outputMode("append").foreachBatch(epoch_writer(out_dir)),
        checkpoint_dir,
        state_partitions,
    )
    return crime_bursts(all_epochs(spark, out_dir).groupBy("area", "day", "from_hour").agg(F.count("*").alias("n")))


def stream_geocode_incidents(
    spark: SparkSession,
    incidents: DataFrame,
    geocodes: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append every (incident, geocode) pair of the stream to a Parquet
    folder through the file sink; returns the folder's committed rows."""
    pairs = geocode_incidents(incidents, geocodes)
    run_until_caught_up(
        spark,
        pairs.writeStream.outputMode("append").format("parquet").option("path", out_dir),
        checkpoint_dir,
        state_partitions,
    )
    return spark.read.parquet(out_dir)


def stream_nearest_station(
    spark: SparkSession,
    incidents: DataFrame,
    stations: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """Keep each firearm record's best (distance, station, year) in state;
    every micro-batch writes the records whose best improved. Returns one row
    per record: dr_no, year, prec, division, distance_m."""
    st = StationSet(stations)
    cands = station_candidates(firearm_points(incidents), st).where(F.col("distance_m").isNotNull())
    best = cands.select("dr_no", ordering_key(F.col("distance_m"), F.col("st_idx"), F.col("year")).alias("_k")).groupBy(
        "dr_no"
    ).agg(F.min("_k").alias("_k"))
    run_until_caught_up(
        spark,
        best.writeStream.outputMode("update").foreachBatch(epoch_writer(out_dir)),
        checkpoint_dir,
        state_partitions,
    )
    # A later update of a record is never worse, so the minimum resolves the log.
    resolved = all_epochs(spark, out_dir).groupBy("dr_no").agg(F.min("_k").alias("_k"))
    idx = key_station(F.col("_k"))
    return resolved.select(
        "dr_no",
        key_year(F.col("_k")).alias("year"),
        st.prec_at(idx).alias("prec"),
        st.division_at(idx).alias("division"),
        key_distance(F.col("_k")).alias("distance_m"),
    )


def stream_job_seconds(
    spark: SparkSession,
    job_runs: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """Drop repeated job records across the whole stream (state keyed by
    app_id, job_id) and keep per-application finished jobs and seconds."""
    jobs = distinct_jobs(job_runs)
    per_app = jobs.groupBy("app_id").agg(
        F.count("duration_ms").alias("finished_jobs"), F.coalesce(F.sum("duration_ms"), F.lit(0)).alias("total_ms")
    )
    run_until_caught_up(
        spark,
        per_app.writeStream.outputMode("complete").foreachBatch(epoch_writer(out_dir)),
        checkpoint_dir,
        state_partitions,
    )
    return latest_epoch(spark, out_dir).select("app_id", "finished_jobs", (F.col("total_ms") / 1000.0).alias("job_seconds"))


def stream_incident_lines_ingest(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """Parse a stream of raw CSV lines into typed records, exactly once.

    Each micro-batch writes the headers, records and quarantined lines that it
    sees under its own epoch, so a replayed batch replaces its output instead
    of repeating it. A part of a file may arrive before its first line; copies
    of the header are therefore dropped when the records are read. Returns all
    committed records: file_name, line_no and the 28 incident columns.
    """
    headers_dir, records_dir, quarantine_dir = (f"{out_dir}/{p}" for p in ("headers", "records", "quarantine"))

    def ingest(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.select("file_name", "line_no", "line").persist()
        try:
            batch.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header")).write.mode(
                "overwrite"
            ).parquet(f"{headers_dir}/epoch={epoch_id}")
            parsed = parse_marked_lines(batch.withColumns({"is_header": F.lit(False), "line_hash": F.xxhash64("line")}), keep=("line_hash",))
            parsed.records.write.mode("overwrite").parquet(f"{records_dir}/epoch={epoch_id}")
            parsed.quarantine.write.mode("overwrite").parquet(f"{quarantine_dir}/epoch={epoch_id}")
        finally:
            batch.unpersist()

    run_until_caught_up(
        spark,
        lines.writeStream.foreachBatch(ingest),
        checkpoint_dir,
        state_partitions,
    )
    headers = spark.read.parquet(headers_dir).select("file_name", F.xxhash64("header").alias("line_hash")).distinct()
    return spark.read.parquet(records_dir).join(broadcast_if_bounded(headers), ["file_name", "line_hash"], "left_anti").drop("epoch", "line_hash")
