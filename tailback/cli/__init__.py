"""Collect, stream and analyse road-traffic observations."""

import argparse
import logging
from collections.abc import Sequence

from tailback.cli import collect, maintain, reports, stream
from tailback.cli.options import Commands


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tailback", description=__doc__)
    commands = Commands(parser)
    for command_module in (collect, stream, maintain, reports):
        command_module.register(commands)
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("tailback").setLevel(logging.INFO)
    arguments.handler(arguments)
