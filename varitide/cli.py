"""The command line: ``python -m varitide <command> --help`` lists each command's options."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from varitide.jobs.deliveries import analyse_folder, profile_dump_columns
from varitide.jobs.extract import ExtractOptions, export_prepared, extract_files
from varitide.jobs.registry import export_workbook_files
from varitide.jobs.submission import build_package
from varitide.jobs.surveillance import (
    RunSettings,
    read_dumps,
    run_on_dumps,
    run_surveillance,
)
from varitide.operators import composition, frequency, regions, substitutions
from varitide.operators.enrichment import add_missing_derived_columns
from varitide.operators.filters import PERIOD_COLUMNS, Periods
from varitide.plans.catalog import standing_queries
from varitide.registry_scheme import STANDARD_SCHEME, RegistryScheme
from varitide.runtime import materialize
from varitide.session import build_session
from varitide.site import DEFAULT_SITE, Site
from varitide.sources.delimited import COMPRESSIONS, write_delimited
from varitide.sources.dumps import load_dump_files
from varitide.sources.fasta import load_fasta_files
from varitide.sources.tables import write_table


def _build_site(args: Namespace) -> Site:
    return Site(args.country, args.region_override, args.lab_marker)


def _periods(args: Namespace) -> Periods:
    return Periods(args.step, args.start, args.end)


def _build_run_settings(args: Namespace) -> RunSettings:
    return RunSettings(
        args.lineage, args.lineage, args.lineage, _periods(args), site=_build_site(args)
    )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _load_samples(spark: SparkSession, args: Namespace) -> DataFrame:
    """The input of an analysis, with whichever derived columns it lacks and can be given."""
    if _is_parquet_path(args.metadata):
        return add_missing_derived_columns(
            spark.read.parquet(args.metadata), _build_site(args)
        )
    return add_missing_derived_columns(
        read_dumps(spark, args.metadata, args.output_dir), _build_site(args)
    )


def _report(table: DataFrame, args: Namespace, name: str) -> None:
    write_delimited(table, f"{args.output_dir}/{name}.tsv")


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Filter, and if asked enrich, metadata dumps of any packing."""
    options = ExtractOptions(
        args.location,
        args.lineage,
        args.name,
        args.enrich,
        args.compress,
        _build_site(args),
    )
    extract_files(spark, args.dumps, args.output_dir, options)


def _regions(spark: SparkSession, args: Namespace) -> None:
    """Sequencing volume and the percentage of chosen lineages by region and period."""
    periods = _periods(args)
    cells = regions.region_proportion(
        _load_samples(spark, args),
        args.lineage,
        periods,
        clip=args.clip,
        own_lab_only=args.own_lab_only,
    )
    cells = materialize(cells)
    _report(cells.orderBy("region_code", periods.column), args, "region_proportion")
    if args.matrix:
        _report(regions.proportion_matrix(cells, periods), args, "region_matrix")


def _mix(spark: SparkSession, args: Namespace) -> None:
    """The mix of lineage groups over time, with rare groups pooled."""
    samples = _load_samples(spark, args)
    periods = _periods(args)
    shares = composition.lineage_composition(samples, periods, args.cutoff)
    _report(
        shares.orderBy(periods.column, "lineage_prepared"), args, "lineage_composition"
    )
    if args.matrix:
        _report(composition.share_matrix(shares, periods), args, "share_matrix")
        _report(
            composition.rare_lineages(samples, periods, args.cutoff),
            args,
            "rare_lineages",
        )
    if args.prepared:
        path = f"{args.output_dir}/prepared.csv"
        export_prepared(samples, path, periods, args.cutoff, _build_site(args))


def _profile(spark: SparkSession, args: Namespace) -> None:
    """The substitution profile of one gene for each lineage glob."""
    table = substitutions.profile(_load_samples(spark, args), args.lineage, args.gene)
    _report(
        table.orderBy("lineage_glob", "pos", "new_residue"),
        args,
        "substitution_profile",
    )


def _timeline(spark: SparkSession, args: Namespace) -> None:
    """The frequency over time of one gene's common substitutions."""
    samples = _load_samples(spark, args)
    table = substitutions.timeline(
        samples, args.lineage, _periods(args), args.cutoff, args.gene
    )
    _report(table, args, "substitution_timeline")


def _frequency(spark: SparkSession, args: Namespace) -> None:
    """The frequency table of a column, overall or within groups."""
    table = frequency.frequency_table(
        _load_samples(spark, args), args.column, args.group_by
    )
    _report(
        frequency.with_report_headers(table, args.column, args.group_by),
        args,
        "frequency",
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Store the enriched samples and the four analyses; run it again to resume."""
    settings = _build_run_settings(args)
    if _is_parquet_path(args.metadata):
        run_surveillance(
            spark.read.parquet(args.metadata), args.output_dir, settings
        ).show()
    else:
        run_on_dumps(spark, args.metadata, args.output_dir, settings).show()


def _deliveries(spark: SparkSession, args: Namespace) -> None:
    """Store the four analyses of overlapping dumps, of which later ones supersede earlier ones."""
    analyse_folder(
        spark, args.inbox, args.output_dir, _build_run_settings(args), args.order
    )


def _columns(spark: SparkSession, args: Namespace) -> None:
    """Profile every column of some dumps, and store each one's frequency table."""
    profiles = profile_dump_columns(load_dump_files(spark, args.dumps), args.output_dir)
    _report(profiles.orderBy("header_name"), args, "column_profile")


def _package(spark: SparkSession, args: Namespace) -> None:
    """Combine FASTA files with their metadata into a JSON package."""
    build_package(
        load_fasta_files(spark, args.fasta), _load_samples(spark, args), args.output_dir
    )


def _registry(spark: SparkSession, args: Namespace) -> None:
    """Clean one source's workbooks into the common registry table."""
    scheme = RegistryScheme.from_file(args.scheme) if args.scheme else STANDARD_SCHEME
    export_workbook_files(spark, args.source, args.workbooks, args.output_dir, scheme)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a standing query on a folder of tables and store its result as Parquet."""
    query = standing_queries()[args.name]
    result = query.run(
        spark, args.data_dir, *([args.output_dir] if query.writes else [])
    )
    write_table(result, f"{args.output_dir}/{args.name}.parquet")


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    groups = {
        n: ArgumentParser(add_help=False)
        for n in ("input", "site", "lineage", "time", "gene")
    }
    groups["input"].add_argument("metadata", help="text or packed dumps, or *.parquet")
    site = groups["site"]
    site.add_argument("--country", default=DEFAULT_SITE.country)
    site.add_argument("--region-override", default=DEFAULT_SITE.region_override)
    site.add_argument("--lab-marker", default=DEFAULT_SITE.lab_marker)
    groups["lineage"].add_argument(
        "--lineage", action="append", default=[], help="a glob; repeatable"
    )
    groups["time"].add_argument("--step", choices=PERIOD_COLUMNS, default="week")
    groups["time"].add_argument(
        "--from", dest="start", help="the first period, such as 2022-W02"
    )
    groups["time"].add_argument("--to", dest="end", help="the last period")
    groups["gene"].add_argument("--gene", default="Spike")
    return groups


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="varitide", description="Viral genomic surveillance on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    parser.add_argument("--spark-log-level", default="ERROR")
    commands = parser.add_subparsers(required=True)
    shared = _build_parent_parsers()

    def command(action: Callable, *uses: str, epilog: str | None = None) -> Callable:
        added = commands.add_parser(
            action.__name__.lstrip("_"),
            help=action.__doc__,
            description=action.__doc__,
            epilog=epilog,
            parents=[shared[group] for group in uses],
            formatter_class=RawDescriptionHelpFormatter,
        )
        added.add_argument("--output-dir", default=".")
        added.set_defaults(action=action)
        return added.add_argument

    option = command(_extract, "site", "lineage")
    option("dumps", nargs="+", help="files, folders or globs")
    option(
        "--location",
        action="append",
        default=[],
        help="a regular expression; repeatable",
    )
    option("--name", help="the output's name; metadata-<today> by default")
    option("--enrich", action="store_true")
    option("--compress", choices=COMPRESSIONS)

    option = command(_regions, "input", "site", "lineage", "time")
    option(
        "--clip", action="store_true", help="start at the lineages' first occurrence"
    )
    option("--own-lab-only", action="store_true")
    option("--matrix", action="store_true", help="also write regions by periods")

    option = command(_mix, "input", "site", "time")
    option("--cutoff", type=float, default=composition.RARE_CUTOFF)
    option(
        "--matrix",
        action="store_true",
        help="also write periods by labels, and the rare groups",
    )
    option(
        "--prepared",
        action="store_true",
        help="also write the samples with their labels",
    )

    command(_profile, "input", "site", "lineage", "gene")

    option = command(_timeline, "input", "site", "lineage", "time", "gene")
    option("--cutoff", type=float, default=substitutions.TIMELINE_CUTOFF)

    option = command(_frequency, "input", "site")
    option("--column", required=True)
    option("--group-by", action="append", default=[])

    command(_run, "input", "site", "lineage", "time")

    option = command(_deliveries, "site", "lineage", "time")
    option("inbox", help="the folder of the dumps")
    option(
        "--order",
        nargs="+",
        default=[],
        help="file names, earliest first; others go by date",
    )

    option = command(_columns)
    option("dumps", nargs="+", help="files, folders or globs")

    option = command(_package, "input", "site")
    option("fasta", nargs="+", help="files, folders or globs")

    option = command(_registry)
    option("source", help="the source's id in the scheme")
    option("workbooks", nargs="+", help="files, folders or globs")
    option("--scheme", help="a YAML or JSON file; the standard scheme by default")

    queries = standing_queries()
    purposes = [f"{name}: {query.purpose}" for name, query in sorted(queries.items())]
    option = command(_query, epilog="\n".join(purposes))
    option("name", choices=queries, metavar="name", help="one of those below")
    option("data_dir", help="the folder of the tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("varitide").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    spark.sparkContext.setLogLevel(args.spark_log_level)
    try:
        args.action(spark, args)
    except (ValueError, AnalysisException) as error:
        parser.error(str(error))
