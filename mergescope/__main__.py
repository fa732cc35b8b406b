"""Run the whole study: ``python -m mergescope ROOT OUTPUT [--sample-size N] [--seed N] [--pretrained-sentiment]``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from mergescope.plans.config import DEFAULT_CONFIG
from mergescope.plans.sentiment import pretrained_scorer
from mergescope.plans.study import run_study
from mergescope.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="mergescope", description="Study what predicts whether a pull request gets merged.")
    parser.add_argument("root", help="folder with the activity tables")
    parser.add_argument("output", help="folder for the reports; those of an earlier run are not overwritten")
    parser.add_argument("--sample-size", type=int, default=DEFAULT_CONFIG.sample_size, help="pull requests to explain row by row")
    parser.add_argument("--seed", type=int, default=DEFAULT_CONFIG.seed, help="seed of that sample")
    parser.add_argument("--pretrained-sentiment", action="store_true", help="rate comments with the model in table sentiment_model")
    options = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session()
    scorer = pretrained_scorer(spark, options.root) if options.pretrained_sentiment else None
    run_study(spark, options.root, options.output, options.sample_size, options.seed, scorer=scorer).show(vertical=True)
    spark.stop()


if __name__ == "__main__":
    main()
