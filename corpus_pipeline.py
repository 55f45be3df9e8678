"""Five-stage pipeline that converts raw documents into token files for a training mix.

Each stage consumes the full output of the previous one. All but the last return documents.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowloom.llm import stages
from flowloom.session import build_session

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_dedup", stages.keep_one_of_each_group),
    ("decontamination", stages.keep_uncontaminated),
    ("source_mixing", stages.resample_sources),
    ("token_files", stages.write_tokens),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return one row per encoded document.

    Token files are written to ``<output_dir>/tokens``, or to the shared directory by default.
    """
    *filter_stages, (stage_name, write_fn) = STAGES
    write_stage = stage_name, partial(write_fn, output_dir=output_dir)
    return stages.run_stages(spark, [*filter_stages, write_stage], data_dir)


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a shared folder for the token files")
    options = parser.parse_args()
    encoded_df = run(
        build_session("corpus-pipeline"), options.data_dir, options.output_dir
    )
    encoded_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
