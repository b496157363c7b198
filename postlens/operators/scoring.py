"""Sentiment from an outside scoring service.

Answers are JSON bodies with an integer ``results.polarity`` of 0, 2 or 4.
Recorded answers are read with ``response_polarity``; live scoring goes
through ``score_with_service``, which opens one service client per task and
sends one request per post, with failures becoming NULL instead of failing
the task.
"""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor, wait
from typing import Callable, Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.functions.json import whole_document
from postlens.functions.sentiment import polarity_name
from postlens.functions.text import clean_text, form_encode

# The request loop runs in Python workers; ship this module with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ANSWER = StructType().add("results", StructType().add("polarity", "integer"))


def response_polarity(response: Column) -> Column:
    """The polarity of a service answer; NULL unless it is a JSON object whose
    ``results.polarity`` is a JSON integer equal to 0, 2 or 4."""
    document = whole_document(response, _ANSWER)
    parsed = document["results"]["polarity"]
    is_object = document.isNotNull() & F.json_object_keys(response).isNotNull()
    return F.when(is_object & parsed.isin(0, 2, 4), parsed)


REQUESTS_AT_ONCE = 8  # per task

# A service: called once per task, returns a function from a batch of encoded
# request texts to answer bodies (None for a failed request).
ServiceFactory = Callable[[], Callable[[list[str]], Iterable[str | None]]]


def _ask(make_service: ServiceFactory, seconds: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        service = make_service()

        def ask(text: str | None) -> str | None:
            return next(iter(service([text])))

        pool = ThreadPoolExecutor(REQUESTS_AT_ONCE)
        for batch in batches:
            answers = []
            for start in range(0, len(batch), REQUESTS_AT_ONCE):
                sent = [pool.submit(ask, t) for t in batch["encoded_text"].iloc[start:start + REQUESTS_AT_ONCE]]
                late = wait(sent, timeout=seconds).not_done
                answers += [(None, "no answer in time") if f in late else
                            (None, repr(f.exception())) if f.exception() else (f.result(), None) for f in sent]
                if late:  # its threads may never come back
                    pool.shutdown(wait=False, cancel_futures=True)
                    pool = ThreadPoolExecutor(REQUESTS_AT_ONCE)
            yield batch.assign(response=[a for a, _ in answers], error=[e for _, e in answers])
        pool.shutdown(wait=False)
    return run


def score_with_service(posts: DataFrame, make_service: ServiceFactory, text_col: str = "text",
                       seconds: float = 20.0) -> DataFrame:
    """``post_id, encoded_text, response, error, polarity, sentiment`` for each post.

    Every post is a request of its own with at most ``seconds`` to answer; one that
    fails leaves its own response NULL and says why in ``error``.  Each action on the
    result asks the service again, so write it to a table first.

    The cleaned text is form-encoded in the JVM; only the encoded requests and
    the answers cross into Python.  Filter and de-duplicate posts before
    calling, so each post is sent once.
    """
    requests = posts.select("post_id", form_encode(clean_text(F.col(text_col))).alias("encoded_text"))
    answers = requests.mapInPandas(_ask(make_service, seconds), "post_id long, encoded_text string, response string, error string")
    return answers.select("post_id", "encoded_text", "response", "error",
                         response_polarity(F.col("response")).alias("polarity")).withColumn(
        "sentiment", polarity_name(F.col("polarity")))
