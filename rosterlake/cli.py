"""Command-line interface. See ``python -m rosterlake --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rosterlake import AllowList, Lake, Rules, RunContext, RunOptions, update_lake
from rosterlake.plans.audit import refresh_audit
from rosterlake.plans.bronze import refresh_bronze
from rosterlake.plans.gold import refresh_gold
from rosterlake.plans.silver import refresh_silver
from rosterlake.plans.upkeep import erase_persons, refile_strays
from rosterlake.schema import HEADER_ALIASES
from rosterlake.session import build_session
from rosterlake.sources.folder import Folder, escape_glob
from rosterlake.sources.inbox import TextInbox

QUERY_PACKAGES = (
    "plans",
    "steps",
    "quality",
    "reports",
    "people",
    "sketches",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"rosterlake.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _alias(text: str) -> tuple[str, str]:
    field, _, header = text.partition("=")
    if field not in HEADER_ALIASES or not header:
        raise argparse.ArgumentTypeError(
            f"expected FIELD=HEADER, FIELD in {list(HEADER_ALIASES)}"
        )
    return field, header


def _build_lake(args: argparse.Namespace) -> Lake:
    return Lake.at(build_session(), args.lake)


def _build_allow_list(args: argparse.Namespace) -> AllowList:
    names = args.allow_list.read_text("utf-8-sig").splitlines()
    return AllowList.of(build_session(), filter(None, names))


def _build_run_context(args: argparse.Namespace) -> RunContext:
    return RunContext(args.at) if args.at else RunContext()


def _build_rules(
    lake: Lake, aliases: Sequence[tuple[str, str]], cut_month: int | None
) -> Rules:
    """Return the lake's rules with extra header aliases and an optional ``cut_month`` override."""
    rules = lake.rules().accepting(aliases)
    return replace(rules, cut_month=cut_month or rules.cut_month)


def _run(args: argparse.Namespace) -> None:
    lake = _build_lake(args)
    summary = update_lake(
        lake.spark,
        args.inbox,
        lake,
        _build_allow_list(args),
        _build_run_context(args),
        _build_rules(lake, args.alias, args.cut_month),
        RunOptions(
            args.encoding, args.stop_on_refused, args.rebuild, not args.counts_only
        ),
    )
    print(json.dumps(asdict(summary)))


def _print_refresh_status(refreshed: bool) -> None:
    print("done" if refreshed else "up to date")


def _bronze(args: argparse.Namespace) -> None:
    inbox = TextInbox(Folder(build_session(), args.inbox), args.encoding)
    _print_refresh_status(
        refresh_bronze(
            _build_lake(args), inbox, _build_run_context(args), args.stop_on_refused
        )
    )


def _silver(args: argparse.Namespace) -> None:
    lake = _build_lake(args)
    _print_refresh_status(
        refresh_silver(lake, _build_rules(lake, args.alias, None), args.rebuild)
    )


def _gold(args: argparse.Namespace) -> None:
    lake = _build_lake(args)
    rules = _build_rules(lake, (), args.cut_month)
    _print_refresh_status(
        refresh_gold(
            lake, _build_allow_list(args), _build_run_context(args), rules, args.rebuild
        )
    )


def _audit(args: argparse.Namespace) -> None:
    _print_refresh_status(
        refresh_audit(
            _build_lake(args),
            _build_allow_list(args),
            _build_run_context(args),
            not args.counts_only,
        )
    )


def _refile(args: argparse.Namespace) -> None:
    refile_strays(
        _build_lake(args), _build_allow_list(args), _build_run_context(args)
    ).groupBy("outcome").count().show()


def _erase(args: argparse.Namespace) -> None:
    erasure_requests = build_session().read.text(escape_glob(args.ids)).toDF("id_pcte")
    erase_persons(
        _build_lake(args),
        erasure_requests,
        _build_allow_list(args),
        _build_run_context(args),
    ).show()


def _query(args: argparse.Namespace) -> None:
    result = discover_queries()[args.name](build_session(), args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _retired(args: argparse.Namespace) -> None:
    for path in _build_lake(args).retired_paths():
        print(path)


_ARGUMENTS = {
    "inbox": {"help": "folder of delivered *.txt files"},
    "lake": {"help": "folder that holds the layers"},
    "ids": {
        "help": "text file of person ids, one per line, with check digit and without dots"
    },
    "--allow-list": {
        "type": Path,
        "required": True,
        "help": "file of centre names in scope",
    },
    "--alias": {
        "type": _alias,
        "action": "append",
        "default": [],
        "metavar": "FIELD=HEADER",
    },
    "--cut-month": {"type": int, "choices": range(1, 13), "metavar": "MONTH"},
    "--encoding": {"default": "UTF-8", "help": "of the delivered files"},
    "--at": {"type": datetime.fromisoformat, "help": "the run's time; default now"},
    "--stop-on-refused": {"action": "store_true", "help": "fail if a file is refused"},
    "--rebuild": {"action": "store_true", "help": "redo Silver and Gold in any case"},
    "--counts-only": {
        "action": "store_true",
        "help": "audit without looking rows up in Gold",
    },
}

_LAKE_COMMANDS = (
    (
        _run,
        "bring a lake up to date with an input folder",
        "inbox lake --allow-list --alias --cut-month --encoding --at --stop-on-refused --rebuild"
        " --counts-only",
    ),
    (
        _bronze,
        "only land the changed files",
        "inbox lake --encoding --at --stop-on-refused",
    ),
    (_silver, "only bring Silver up to date with Bronze", "lake --alias --rebuild"),
    (
        _gold,
        "only publish Gold from Silver",
        "lake --allow-list --cut-month --at --rebuild",
    ),
    (
        _audit,
        "only audit the layers as they stand",
        "lake --allow-list --at --counts-only",
    ),
    (
        _refile,
        "move files of misnamed folders to their month",
        "lake --allow-list --at",
    ),
    (
        _erase,
        "erase persons, and keep them out from now on",
        "lake ids --allow-list --at",
    ),
    (_retired, "list the folders that a lake no longer uses", "lake"),
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterlake")
    subparsers = parser.add_subparsers(dest="command", required=True)

    for handler, help_text, arg_names in _LAKE_COMMANDS:
        subparser = subparsers.add_parser(handler.__name__.lstrip("_"), help=help_text)
        subparser.set_defaults(action=handler)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])

    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.set_defaults(action=_query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see: list"
    )
    query_parser.add_argument("folder", help="a lake, or a folder of <table>.parquet")
    query_parser.add_argument(
        "--output", help="new folder for the result; default: print the first rows"
    )

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        action=_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rosterlake").setLevel(logging.INFO)
    args.action(args)
