"""The command line: ``python -m zonescout <job> --input-dir ... --output-dir ...``.

Every job is a command, and its parameters are the command's options.
"""

import argparse
import csv
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from zonescout import jobs
from zonescout.plans.scoring import SCENARIO_SCHEMA, Weights
from zonescout.storage.datasets import OutputFolder

Job = Callable[..., DataFrame]

# Jobs have many stages with large expressions. Disable Python call-site capture and enlarge the
# codegen cache, since capture and recompilation would take up a significant part of a short run.
SESSION_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _conditions(path: str) -> list[tuple[str | None, ...]]:
    with open(path, encoding="utf-8-sig", newline="") as csv_file:
        fields = ("category", "key", "value")
        return [
            tuple(row.get(name) or None for name in fields)
            for row in csv.DictReader(csv_file)
        ]


# argparse settings for each job parameter.
_OPTIONS = {
    "input_dir": {"help": "folder with the input tables"},
    "output_dir": {"help": "folder to publish the results in"},
    "model_dir": {"help": "the output folder of train_scoring_model"},
    "inbox": {"help": "folder to watch for new files"},
    "every": {
        "help": "keep running with this pause between batches, such as '1 minute'"
    },
    "categories": {"nargs": "+", "help": "business categories"},
    "weights": {
        "nargs": 5,
        "type": float,
        "metavar": ("PEOPLE", "LIGHT", "ROADS", "RENT", "RIVALS"),
        "help": "the five non-negative scoring weights",
    },
    "scenarios": {"help": f"CSV file with a header and the columns {SCENARIO_SCHEMA}"},
    "conditions": {
        "type": _conditions,
        "help": "local CSV file with the header category,key,value; an empty value accepts any",
    },
    "baseline": {"help": "the scenario to compare the others with"},
    "cutoff": {
        "type": _instant,
        "help": "ISO date or time, in UTC unless it has an offset",
    },
    "metres": {"type": float, "help": "how far to look"},
    "count": {"type": int, "help": "how many to return or to form"},
    "min_neighbours": {
        "type": int,
        "help": "neighbours that make a business a cluster's core",
    },
    "country": {"help": "two-letter code of the home country"},
    "dial_code": {"help": "dialling code of the home country, without a plus"},
}


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the module that take ``spark`` first, by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def all_jobs() -> dict[str, Job]:
    """Return the jobs from every module in ``zonescout.jobs``, sorted by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        jobs_by_name |= discover_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs_by_name.items()))


def build_parser(
    program: str,
    jobs_by_name: dict[str, Job],
    extra_options: dict[str, dict] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(program, description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    options = _OPTIONS | (extra_options or {})
    for name, job in jobs_by_name.items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        job_parser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        required = {p.name: p.default is p.empty for p in parameters} | {
            "output_dir": True
        }
        for option, is_required in required.items():
            flag = "--" + option.replace("_", "-")
            job_parser.add_argument(flag, required=is_required, **options[option])
    status_parser = subparsers.add_parser(
        "status", help="Show the current files of an output folder."
    )
    status_parser.add_argument("--output-dir", required=True, **_OPTIONS["output_dir"])
    status_parser.set_defaults(job=print_status)
    return parser


def print_status(spark: SparkSession, output_dir: str) -> None:
    """Print each version directory as 'current' (with row count) or 'superseded' (deletable)."""
    for dataset in OutputFolder(spark, output_dir).datasets():
        for version in dataset.in_use():
            print("current", version.path, version.rows, sep="\t")
        for path in dataset.superseded():
            print("superseded", path, sep="\t")


def main(argv: Sequence[str] | None = None) -> None:
    run(build_parser("zonescout", all_jobs()), argv)


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    if "weights" in options:
        try:
            options["weights"] = Weights(*options["weights"])
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("zonescout").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"zonescout {job.__name__}")
    spark = builder.config(map=SESSION_SETTINGS).getOrCreate()
    if "scenarios" in options:
        options["scenarios"] = spark.read.csv(
            options["scenarios"], SCENARIO_SCHEMA, header=True, enforceSchema=False
        )

    # If a job does not write its own output, publish its result as a dataset named after the job.
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, **options)
    else:
        dataset = OutputFolder(spark, options.pop("output_dir"))[job.__name__]
        dataset.publish(job(spark, **options))
