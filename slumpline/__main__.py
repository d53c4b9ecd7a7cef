"""Command line: list the jobs, or run one over a folder of tables and write its result as Parquet.

    python -m slumpline list
    python -m slumpline run JOB TABLES_DIR OUT_DIR
"""

from __future__ import annotations

import sys

from slumpline.plans import jobs


def main(argv: list[str]) -> int:
    if len(argv) >= 1 and argv[0] == "list":
        for name in sorted(jobs()):
            print(name)
        return 0
    if len(argv) == 4 and argv[0] == "run":
        from pyspark.sql import SparkSession

        from slumpline.session import RECOMMENDED_CONF, ensure_checkpoint_dir

        _, name, tables_dir, out_dir = argv
        builder = SparkSession.builder.appName(f"slumpline-{name}")
        for k, v in RECOMMENDED_CONF.items():
            builder = builder.config(k, v)
        spark = builder.getOrCreate()
        ensure_checkpoint_dir(spark)
        jobs()[name](spark, tables_dir).write.mode("overwrite").parquet(out_dir)
        return 0
    print(__doc__, file=sys.stderr)
    return 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
