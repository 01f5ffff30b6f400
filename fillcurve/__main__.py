"""Command-line entry point. See ``python -m fillcurve --help``."""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from fillcurve.config import DEFAULT_CONFIG, Config
from fillcurve.errors import InputError
from fillcurve.jobs.runs import MODES, RunPaths, run
from fillcurve.session import build_session

_PATH_ARGUMENTS = {
    "input_dir": ("-i", "folder with the minute and hourly feeds"),
    "features": (
        "-fe",
        "feature table, written from the feeds or read by the *_ONLY modes",
    ),
    "model": ("-t", "saved models, written by training and read by prediction"),
    "scaler": (
        "-s",
        "saved scaler, written by TRAINING and read by PREDICTION if so configured",
    ),
    "predictions": ("-p", "prediction table"),
    "metrics": ("-ev", "folder for the JSON object with the four metrics"),
    "export": (
        "-x",
        "where training also saves its winner on its own, as a bare model",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fillcurve",
        description="Train or apply models of the price that a sale fetches.",
    )
    parser.add_argument("-m", "--mode", required=True, choices=MODES)
    parser.add_argument(
        "-l",
        "--labels",
        action="store_true",
        help="in prediction, use labels and report accuracy",
    )
    parser.add_argument(
        "-c",
        "--config",
        type=Path,
        help="JSON file of settings; without it the defaults apply",
    )
    for name, (flag, help_text) in _PATH_ARGUMENTS.items():
        option = "--" + name.replace("_", "-")
        parser.add_argument(
            flag,
            option,
            default=getattr(RunPaths, name),
            help=f"{help_text} (default: %(default)s)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected mode, exiting with a one-line error message if the input or configuration is invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fillcurve").setLevel(logging.INFO)
    try:
        config = (
            Config.from_mapping(json.loads(args.config.read_text()))
            if args.config
            else DEFAULT_CONFIG
        )
        paths = RunPaths(**{name: getattr(args, name) for name in _PATH_ARGUMENTS})
        result = run(build_session(), args.mode, paths, config, args.labels)
    except InputError as error:
        raise SystemExit(f"fillcurve: {error}") from error
    if result.metrics is not None:
        print(json.dumps(result.metrics.first().asDict()))


if __name__ == "__main__":
    main()
