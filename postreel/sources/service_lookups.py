"""Asking the archive service about names, on the executors.

The answers come back shaped like saved ones (``service_lookups``), so requests
are checked alike against a live service and against a saved copy.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postreel import schemas
from postreel.operators import archive as A
from postreel.operators.requests import EARLIEST, INFO
from postreel.session import save_table, ship_package

MAX_ATTEMPTS = 11


def ask_service(spark: SparkSession, requests: DataFrame, connect: Callable[[], object], tasks: int = 8,
                retry_pause: float = 1.0) -> DataFrame:
    """The service's answers about every name that ``requests`` can be about.

    ``connect`` opens a connection in a task; its ``lookup(question, entity_type,
    name)`` returns a status and a body. Both questions are asked once per
    distinct name, and again after a growing pause while the answer is no 200, at
    most ``MAX_ATTEMPTS`` times; the last answer is kept as it is. ``tasks`` bounds
    how many names are asked about at once. The answers are saved once.
    """
    ship_package(spark)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        service = connect()
        for names in batches:
            rows = []
            for row in names.itertuples(index=False):
                for question in (EARLIEST, INFO):
                    for attempt in range(1, MAX_ATTEMPTS + 1):
                        status, body = service.lookup(question, row.entity_type, row.name)
                        if status == 200 or attempt == MAX_ATTEMPTS:
                            break
                        time.sleep(retry_pause * attempt)
                    rows.append((row.lookup_id, question, row.entity_type, row.name, status,
                                 datetime.now(timezone.utc), body))
            yield pd.DataFrame(rows, columns=schemas.SERVICE_LOOKUPS.names)

    names = (requests.filter(~A.invalid_type() & ~A.too_short()).select(*A.ENTITY_KEY).distinct()
             .repartition(tasks, *A.ENTITY_KEY)
             .select(F.monotonically_increasing_id().alias("lookup_id"), *A.ENTITY_KEY))
    return save_table(spark, names.mapInPandas(ask, schemas.SERVICE_LOOKUPS), "service-lookups")
