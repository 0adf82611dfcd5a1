"""The summariser rules (batched, loaded once, never fed empty text) and the index writers."""

import json
import os

from pyspark.sql import functions as F
from tidings.operators.prompts import approx_prompt


def recording_backend_factory(log_dir):
    """A fake model: records each batch it is given and every time it is built, answers upper-case."""

    def factory():
        import uuid

        with open(os.path.join(log_dir, f"load-{os.getpid()}-{uuid.uuid4().hex}"), "w") as fh:
            fh.write("loaded")

        def run(texts):
            with open(os.path.join(log_dir, f"batch-{os.getpid()}-{uuid.uuid4().hex}.json"), "w") as fh:
                json.dump(texts, fh)
            return [t.upper() for t in texts]

        return run

    return factory


def test_approx_prompt_truncates_to_budget(spark):
    long_text = " ".join(["word"] * 700)
    df = spark.createDataFrame([(long_text,), ("short text",)], "text string")
    rows = df.select(approx_prompt(F.col("text")).alias("p")).select("p.*").collect()
    assert rows[0]["truncated"] is True and rows[0]["n_tokens"] == 512
    assert rows[0]["prompt"].startswith("summarize: word") and len(rows[0]["prompt"].split()) == 511 - 2 + 1
    assert rows[1]["prompt"] == "summarize: short text" and rows[1]["truncated"] is False


def test_shared_dir_is_stable_within_an_application(spark):
    from tidings.session import run_dir, shared_dir

    assert shared_dir(spark) == shared_dir(spark)
    assert run_dir(spark, "job") != run_dir(spark, "job")
