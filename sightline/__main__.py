"""Run one job over a landing folder and write its result as Parquet.

    python -m sightline <job> <landing_folder> <output_folder> [<work_folder>]

``<job>`` is any function of ``sightline.plans.landing_jobs`` or ``sightline.plans.ingest_jobs``
(for example ``build_feature_mart``, ``kpis_by_user``, ``daily_refresh``, ``quality_report``).
The jobs ``ingest_incremental``, ``daily_refresh`` and ``rebuild_marts`` keep their batches, marks and
marts in ``<work_folder>``, and the next run with it goes on from there. The session must name a shared
``spark.checkpoint.dir`` (for example through ``spark-submit --conf``).
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from sightline.plans import ingest_jobs, landing_jobs
from sightline.session import apply_conf


def main(argv: list[str]) -> int:
    if len(argv) not in (3, 4):
        print(__doc__.strip(), file=sys.stderr)
        return 2
    job_name, root, out, *work = argv
    job = getattr(landing_jobs, job_name, None) or getattr(ingest_jobs, job_name, None)
    if job is None or not callable(job):
        print(f"unknown job {job_name}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"sightline-{job_name}").getOrCreate()
    apply_conf(spark)
    job(spark, root, *work).write.mode("errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))
