"""Run the jobs from a command line: ``python -m postreel export|harvest|urls``."""

from __future__ import annotations

import argparse
import os
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postreel import schemas
from postreel.operators.fetch import HttpTransport, RecordedTransport
from postreel.operators.posts import DEFAULT_FLAIRS
from postreel.plans import harvest, service_export
from postreel.session import build_session
from postreel.sources import tables
from postreel.sources.archive_api import HttpArchiveTransport
from postreel.sources.jsonl import read_records
from postreel.sources.url_lists import read_url_files

ENTITY_TYPES = {"subreddit": "subreddit", "user": "author"}


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="postreel", description=__doc__)
    jobs = top.add_subparsers(dest="job", required=True)

    export = jobs.add_parser("export", help="export the records of communities or users from the archive service")
    export.add_argument("names", nargs="+")
    export.add_argument("--type", choices=list(ENTITY_TYPES), default="subreddit")
    export.add_argument("--posts", action="store_true", help="only posts, unless --comments is given too")
    export.add_argument("--comments", action="store_true", help="only comments, unless --posts is given too")
    export.add_argument("--start-date", help="YYYY-MM-DD; default: the first record")
    export.add_argument("--end-date", help="YYYY-MM-DD, exclusive; default: none")
    export.add_argument("--append", action="store_true", help="add to existing files instead of replacing them")
    export.add_argument("--harvest", action="store_true", help="then fetch the songs in the exported posts")
    source = export.add_mutually_exclusive_group(required=True)
    source.add_argument("--service", help="base URL of the archive service")
    source.add_argument("--answers", help="folder of saved answers (service_lookups, slice_pages, http_responses)")

    songs = jobs.add_parser("harvest", help="fetch the songs in exported posts (JSON lines) and write a manifest")
    songs.add_argument("--flairs", nargs="+", default=list(DEFAULT_FLAIRS))
    urls = jobs.add_parser("urls", help="fetch the songs named in a URL column (JSON lines) or in URL lists (text)")
    urls.add_argument("--lists", action="store_true", help="the input holds one URL per line")
    urls.add_argument("--url-field", default="url")
    urls.add_argument("--id-field", default="id")
    for job in (songs, urls):
        job.add_argument("--input", required=True)
        job.add_argument("--max", type=int, help="take only the first so many candidates (not of URL lists)")
    songs.add_argument("--force", action="store_true", help="fetch files again that are in the store")
    for job in (export, songs, urls):
        job.add_argument("--output-dir", required=True, help="shared folder for files and reports")
        job.add_argument("--sleep", type=float, default=0.5, help="seconds between requests to one host")
    return top


def _requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    rows = [(i, ENTITY_TYPES[args.type], name, args.posts, args.comments, args.start_date, args.end_date)
            for i, name in enumerate(args.names)]
    return spark.createDataFrame(rows, schemas.EXPORT_REQUESTS)


def run_export(spark: SparkSession, args: argparse.Namespace) -> service_export.ServiceExport:
    requests = _requests(spark, args)
    if args.answers:
        export = service_export.export_saved(
            spark, requests, tables.service_lookups(spark, args.answers), tables.slice_pages(spark, args.answers),
            args.output_dir, args.append)
    else:
        export = service_export.export_live(spark, requests, partial(HttpArchiveTransport, args.service),
                                            args.output_dir, args.append, base_url=args.service)
    export.checked.select("name", "status", "n_posts", "n_comments").show(len(args.names), False)
    export.exported.groupBy("entity_type", "name", "kind").agg(F.count("id").alias("exported")).show(100, False)
    if not export.uncovered.isEmpty():
        print(f"Parts of the histories are missing; see {export.run}/uncovered")
    if args.harvest:
        transport = (RecordedTransport(tables.http_responses(spark, args.answers)) if args.answers
                     else HttpTransport(pause=args.sleep))
        service_export.harvest_export(spark, export, None, transport)
        print(f"Manifest and summary: {export.run}/harvest")
    return export


def main(arguments: Sequence[str] | None = None) -> None:
    args = parser().parse_args(arguments)
    if "://" not in args.output_dir:
        args.output_dir = os.path.abspath(args.output_dir)
    spark = build_session()
    if args.job == "export":
        run_export(spark, args)
        return
    store = os.path.join(args.output_dir, "media")
    reports = os.path.join(args.output_dir, "runs", uuid.uuid4().hex[:16])
    transport = HttpTransport(pause=args.sleep)
    if args.job == "harvest":
        harvest.harvest_posts(spark, read_records(spark, args.input), None, transport, store, args.flairs,
                              args.force, args.max, reports)
    elif args.lists:
        harvest.harvest_url_list(spark, read_url_files(spark, args.input), None, transport, store, reports)
    else:
        schema = StructType([StructField(name, StringType()) for name in {args.url_field, args.id_field}])
        harvest.harvest_url_column(spark, read_records(spark, args.input, schema), None, transport, store,
                                   args.url_field, args.id_field, max_items=args.max, output_dir=reports)
    print(f"Reports: {reports}")


if __name__ == "__main__":
    main()
