"""Run one text job on a folder of tables: ``python -m fieldtally.llm JOB --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from fieldtally.llm import jobs
from fieldtally.session import build_session
from fieldtally.sources.scratch import scratch_scope

JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_verdicts,
        jobs.quality_scores,
        jobs.url_verdicts,
        jobs.near_duplicates,
        jobs.repeated_passages,
        jobs.benchmark_leaks,
        jobs.secret_findings,
        jobs.quoted_chats,
        jobs.bpe_round_trip,
        jobs.token_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fieldtally.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    parser.add_argument(
        "--target", help="new folder for the token store that token_shards writes"
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[*]; by default spark-submit's"
    )
    args = parser.parse_args(argv)
    if (JOBS[args.job] is jobs.token_shards) != bool(args.target):
        parser.error(f"{args.job} {'takes no' if args.target else 'needs a'} --target")
    options = {"target": args.target} if args.target else {}
    with scratch_scope():
        JOBS[args.job](build_session(args.master), args.data, **options).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
