"""Live scoring through a caller-supplied service, and reading its answers."""

from __future__ import annotations

import json
import time

from pyspark.sql import functions as F

from postlens.operators.scoring import response_polarity, score_with_service


def test_answer_parsing(spark):
    answers = ['{"results":{"polarity":0}}', '{"results":{"polarity":2}}', ' {"results": {"polarity": 4}, "x": 1} ',
               '{"results":{"polarity":3}}', '{"results":{"polarity":"4"}}', "{}", "oops", "", None,
               '{"results":{"polarity":4.0}}', "<html>timeout</html>",
               '{"results":{"polarity":2}} x', '{"results":{"polarity":2}}{}', "{'results':{'polarity':2}}"]
    df = spark.createDataFrame([(a,) for a in answers], "r string")
    got = [r.p for r in df.select(response_polarity(F.col("r")).alias("p")).collect()]
    assert got == [0, 2, 4, None, None, None, None, None, None, None, None, None, None, None]


def make_service():
    # A made-up service: positive when the request mentions "love", fails on "boom".
    def answer(requests):
        out = []
        for text in requests:
            if "boom" in text:
                out.append("<html>busy</html>")
            else:
                out.append(json.dumps({"results": {"polarity": 4 if "love" in text else 2}}))
        return out
    return answer


def test_one_failed_request_is_one_missing_answer(spark):
    def make_failing():
        def answer(requests):
            if "slow" in requests[0]:
                time.sleep(3)
            if "bad" in requests[0]:
                raise OSError("connection lost")  # made up
            return ['{"results":{"polarity":2}}'] * len(requests)
        return answer

    posts = spark.createDataFrame([(1, "fine"), (2, "bad"), (3, "slow"), (4, "good")], "post_id long, text string")
    rows = {r.post_id: r for r in score_with_service(posts.coalesce(1), make_failing, seconds=1).collect()}
    assert {k: r.polarity for k, r in rows.items()} == {1: 2, 2: None, 3: None, 4: 2}
    assert "connection lost" in rows[2].error and rows[3].error == "no answer in time" and rows[1].error is None


def test_score_with_service(spark):
    posts = spark.createDataFrame([(1, "I LOVE it https://x"), (2, "boom\tgoes"), (3, "plain text")],
                                  "post_id long, text string")
    rows = {r.post_id: r for r in score_with_service(posts, make_service).collect()}
    assert rows[1].encoded_text == "i+love+it" and rows[1].sentiment == "positive"
    assert rows[2].encoded_text == "boom%09goes" and rows[2].polarity is None
    assert rows[3].polarity == 2 and rows[3].sentiment == "neutral"
