"""Commands that list and run built-in plans and display job outputs."""

import inspect
from argparse import Namespace
from functools import partial
from itertools import groupby

from tailback.cli import options
from tailback.plans import catalog
from tailback.sinks.tables import KeyedTable


def register(commands: options.Commands) -> None:
    parser = commands.add("list", list_plans)
    parser.add_argument(
        "--markdown",
        action="store_true",
        help="print the full descriptions as a document",
    )

    parser = commands.add("run", run, options.output_options)
    parser.add_argument(
        "plan",
        choices=sorted(catalog()),
        metavar="PLAN",
        help="one of those that 'list' prints",
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of tables; for reports on the archives, a workspace too",
    )
    parser.add_argument(
        "--work-dir",
        help="where a job keeps its outputs and progress; reuse it to resume",
    )

    parser = commands.add("show", show, options.output_options)
    parser.add_argument("table", help="the folder of an output, such as WORKSPACE/jams")
    parser.add_argument(
        "--where",
        default="true",
        metavar="SQL",
        help="only rows that meet this condition",
    )


def list_plans(arguments: Namespace) -> None:
    """List the plans available to 'run'."""
    if arguments.markdown:
        print(
            "# Plans\n\nRun one with `tailback run PLAN --data FOLDER`, or call it with a session and that folder."
        )
    for module, plans in groupby(catalog().values(), inspect.getmodule):
        if arguments.markdown:
            print(f"\n## {module.__name__}\n\n{_summary(module)}")
            print(
                *(f"\n### {plan.__name__}\n\n{inspect.getdoc(plan)}" for plan in plans),
                sep="\n",
            )
        else:
            print(
                _summary(module),
                *(f"  {plan.__name__:28}{_summary(plan)}" for plan in plans),
                sep="\n",
            )


def run(arguments: Namespace) -> None:
    """Run a job or report on a directory of tables."""
    plan = catalog()[arguments.plan]
    if arguments.work_dir:
        if "work_dir" not in inspect.signature(plan).parameters:
            arguments.error(
                f"{arguments.plan} keeps nothing between runs, so it takes no --work-dir"
            )
        plan = partial(plan, work_dir=arguments.work_dir)
    options.write_or_show(plan(options.session(), arguments.data), arguments)


def show(arguments: Namespace) -> None:
    """Read a job's output. For a keyed table, return the current row for each key."""
    spark = options.session()
    table = KeyedTable.open(spark, arguments.table)
    df = table.read() if table else spark.read.parquet(arguments.table)
    options.write_or_show(df.filter(arguments.where), arguments)


def _summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
