"""The command line: ``python -m zonescout.llm <job> --input-dir ... --output-dir ...``."""

from collections.abc import Sequence

from zonescout import cli
from zonescout.llm import jobs

_OPTIONS = {
    "query_every": {
        "type": int,
        "help": "search for the vectors whose id this number divides",
    },
    "tokenizer_dir": {
        "help": f"folder of {jobs.TOKENIZER_FILE}; by default $TOKENIZER_DIR"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    cli.run(cli.build_parser("zonescout.llm", cli.discover_jobs(jobs), _OPTIONS), argv)


if __name__ == "__main__":
    main()
