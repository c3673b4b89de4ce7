"""Command line: ``python -m vitrine <run> --data <tables folder> --out <folder>``.

Runs one of the end-to-end runs in ``vitrine.plans.runs`` and prints the
folders it wrote. Submit with ``spark-submit -m vitrine`` or run locally.
"""

from __future__ import annotations

import argparse
import json

from vitrine.plans import runs
from vitrine.session import build_session

RUNS = {
    "prepare-listings": runs.prepare_listings,
    "prepare-photos": runs.prepare_photos,
    "build-search-corpus": runs.build_search_corpus,
    "summarise-training-log": runs.summarise_training_log,
}


def main(argv: list[str] | None = None) -> dict[str, str]:
    """Parse the command line, run the chosen stage and return the folders it wrote."""
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__.splitlines()[0])
    parser.add_argument("run", choices=sorted(RUNS) + ["answer-requests", "train-and-evaluate"])
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--out", required=True, help="folder the run writes its tables under")
    parser.add_argument("--corpus", help="saved search corpus (answer-requests, train-and-evaluate)")
    parser.add_argument("--listings", help="saved clean listings (answer-requests, train-and-evaluate)")
    parser.add_argument("--dictionary", help="saved category dictionary (train-and-evaluate)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)

    spark = build_session(f"vitrine {args.run}", args.master)
    if args.run == "answer-requests":
        written = runs.answer_requests(spark, args.data, args.corpus, args.out, args.listings)
    elif args.run == "train-and-evaluate":
        written = runs.train_and_evaluate(spark, args.data, args.corpus, args.listings, args.dictionary, args.out)
    else:
        written = RUNS[args.run](spark, args.data, args.out)
    print(json.dumps(written, indent=2))
    return written


if __name__ == "__main__":
    main()
