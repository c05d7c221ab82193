"""Run a job from the command line (for example under ``spark-submit``).

    spark-submit starmart/cli.py run_hourly --tables /data/tables --root /warehouse/hourly

``--root`` is where the job keeps its tables; running the same job again on the
same root continues from what is stored there (appends, merges, serial keys),
as a scheduler's next run would.  Prints the job's row-count report.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from starmart.plans import jobs
from starmart.session import new_run_dir, use_utc
from starmart.sinks.tables import TableStore
from starmart.schemas import RECORD_ARRIVAL
from starmart.sources.raw_files import read_catalog, read_csv_log, read_log, split_refused
from starmart.sources.tables import event_csv_rows, listen_events, song_records

JOBS = ("run_from_files", "run_upsert", "run_serving", "run_warehouse", "run_lake", "run_hourly",
        "incremental_load", "incremental_serving")


def run(spark: SparkSession, job: str, tables: str | None, root: str, log_dir: str | None = None,
        checkpoint: str | None = None, files_per_batch: int | None = None,
        songs_dir: str | None = None, csv_dir: str | None = None):
    """Run ``job`` with its state under ``root``.

    Batch jobs take their input from the tables in ``tables`` or, without it, from
    the folders of raw files that they need.
    """
    use_utc(spark)
    if job == "run_from_files":
        return jobs.run_from_files(spark, songs_dir, log_dir, csv_dir, root)
    if tables is None and not job.startswith("incremental"):
        return run_raw(spark, job, root, songs_dir, log_dir, csv_dir)
    if job == "run_lake":
        return jobs.run_lake(spark, song_records(spark, tables), listen_events(spark, tables),
                             root)
    if job in ("incremental_load", "incremental_serving"):
        if not (log_dir and checkpoint):
            raise ValueError(f"{job} needs --log-dir and --checkpoint")
        if job == "incremental_load":
            from starmart.streaming.incremental import incremental_load
            return incremental_load(spark, log_dir, song_records(spark, tables), root,
                                    checkpoint, files_per_batch)
        from starmart.streaming.serving import incremental_serving
        return incremental_serving(spark, log_dir, root, checkpoint, files_per_batch)
    store = TableStore(spark, root)
    if job == "run_serving":
        return jobs.run_serving(spark, event_csv_rows(spark, tables), store,
                                f"{root}/play_extract")
    fn = {"run_upsert": jobs.run_upsert, "run_warehouse": jobs.run_warehouse,
          "run_hourly": jobs.run_hourly}.get(job)
    if fn is None:
        raise ValueError(f"unknown job {job!r}; expected one of {JOBS}")
    return fn(spark, song_records(spark, tables), listen_events(spark, tables), store)


def run_raw(spark: SparkSession, job: str, root: str, songs_dir: str | None, log_dir: str | None,
            csv_dir: str | None):
    """Run one batch job on raw files; refused lines are stored under ``root``."""
    parsed = ([read_csv_log(spark, csv_dir)] if job == "run_serving"
              else [read_catalog(spark, songs_dir), read_log(spark, log_dir)])
    rows = [split_refused(lines, f"{new_run_dir(spark, 'raw')}/rows", f"{root}/refused") for lines in parsed]
    if job == "run_serving":
        return jobs.run_serving(spark, *rows, TableStore(spark, root), f"{root}/play_extract")
    if job == "run_lake":
        return jobs.run_lake(spark, *rows, root)
    more = [RECORD_ARRIVAL] if job == "run_upsert" else []
    return getattr(jobs, job)(spark, *rows, TableStore(spark, root), *more)


def main(argv: list[str] | None = None) -> list:
    parser = argparse.ArgumentParser(description="Run a starmart job.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--tables", help="folder of the input tables; or give folders of raw files")
    parser.add_argument("--songs-dir", help="folder of the catalog's JSON files")
    parser.add_argument("--csv-dir", help="folder of the CSV log files")
    parser.add_argument("--root", required=True, help="where the job keeps its tables")
    parser.add_argument("--log-dir", help="folder of the JSON log files (CSV for incremental_serving)")
    parser.add_argument("--checkpoint", help="stream checkpoint (incremental loads)")
    parser.add_argument("--files-per-batch", type=int)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    report = run(spark, args.job, args.tables, args.root, args.log_dir, args.checkpoint,
                 args.files_per_batch, args.songs_dir, args.csv_dir).collect()
    for row in report:
        print(*row, sep="\t")
    return report


if __name__ == "__main__":
    main(sys.argv[1:])
