"""The pretrained-model path run through Spark end to end, with stand-in torch and transformers packages.

The stand-ins are written by the test into a scratch folder and put on PYTHONPATH of a separate Python
process, so both its Spark driver and its Python workers import them; the real libraries are never needed.
"""

import json
import os
import subprocess
import sys
import textwrap

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

FAKE_TORCH = '''
class no_grad:
    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False
'''

# Made-up model for the test: one token id per character, and the "summary" is the first word, upper-cased.
FAKE_TRANSFORMERS = '''
class _Encoding(dict):
    def to(self, device):
        return self


class AutoTokenizer:
    @classmethod
    def from_pretrained(cls, name):
        return cls()

    def __call__(self, texts, max_length=None, truncation=False, padding=False, return_tensors=None,
                 add_special_tokens=True):
        ids = [[ord(c) for c in t] + [1] for t in texts]
        if truncation and max_length:
            ids = [i[: max_length - 1] + [1] if len(i) > max_length else i for i in ids]
        return _Encoding(input_ids=ids)

    def decode(self, ids, skip_special_tokens=True):
        return "".join(chr(i) for i in ids if i != 1)

    def batch_decode(self, batch, skip_special_tokens=True):
        import os
        log = os.environ.get("STAND_IN_CALL_LOG")
        if log:
            with open(log, "a") as fh:
                fh.write("x" * len(batch))
        out = []
        for ids in batch:
            text = "".join(chr(i) for i in ids if i != 1)
            words = text[len("summarize: "):].split()
            out.append(words[0].upper() if words else "EMPTY")
        return out


class T5ForConditionalGeneration:
    @classmethod
    def from_pretrained(cls, name):
        return cls()

    def to(self, device):
        return self

    def eval(self):
        return self

    def generate(self, input_ids=None, **settings):
        assert settings["num_beams"] == 4 and settings["max_length"] == 150
        return input_ids
'''

SCRIPT = '''
import json, os, sys
from pyspark.sql import SparkSession, functions as F
spark = (SparkSession.builder.master("local[2]").config("spark.sql.shuffle.partitions", "4")
         .config("spark.ui.enabled", "false").getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
if not spark.conf.get("spark.checkpoint.dir", None):
    spark.conf.set("spark.checkpoint.dir", sys.argv[2])
from tidings.plans import model, streams
base = sys.argv[1]
fanned = streams.fan_out_enriched_stream(spark, base).select("text").collect()
with open(os.environ["STAND_IN_CALL_LOG"]) as fh:
    fan_out_calls = len(fh.read())
indexed = streams.stream_summarise_to_index(spark, base).select("text", "Summary").collect()
summaries = model.summarise_messages_model(spark, base)
prompts = model.model_prompts(spark, base)
s_rows = summaries.select("text", "Summary", "summariser").collect()
p_rows = prompts.select("prompt", "n_tokens", "truncated", "token_rule").collect()
print(json.dumps({
    "summariser": sorted({r["summariser"] for r in s_rows}),
    "summaries": [[r["text"], r["Summary"]] for r in s_rows],
    "rules": sorted({r["token_rule"] for r in p_rows}),
    "prompts": [[r["prompt"], r["n_tokens"], r["truncated"]] for r in p_rows],
    "indexed": [[r["text"], r["Summary"]] for r in indexed],
    "fan_out_calls": fan_out_calls,
    "fan_out_texts": sum(1 for r in fanned if r["text"] not in (None, "")),
}))
'''


@pytest.fixture(scope="module")
def model_run(tmp_path_factory, sf0001):
    root = tmp_path_factory.mktemp("stand-in-libs")
    for name, body in (("torch", FAKE_TORCH), ("transformers", FAKE_TRANSFORMERS)):
        (root / name).mkdir()
        (root / name / "__init__.py").write_text(textwrap.dedent(body))
    script = root / "run.py"
    script.write_text(SCRIPT)
    env = dict(
        os.environ,
        PYTHONPATH=os.pathsep.join([str(root), REPO, os.environ.get("PYTHONPATH", "")]),
        STAND_IN_CALL_LOG=str(root / "calls.log"),
    )
    done = subprocess.run(
        [sys.executable, str(script), sf0001, str(tmp_path_factory.mktemp("ckpt"))],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-3000:]
    return json.loads(done.stdout.strip().splitlines()[-1])


def expected_summary(text):
    if text is None or text == "":
        return "No text"
    words = text.split()
    return words[0].upper() if words else "EMPTY"


def test_fan_out_summarises_each_message_once(model_run):
    assert model_run["fan_out_texts"] > 0
    assert model_run["fan_out_calls"] == model_run["fan_out_texts"]


def test_stream_to_index_uses_the_model(model_run, sf0001):
    import pyarrow.parquet as pq

    assert len(model_run["indexed"]) == pq.read_metadata(os.path.join(sf0001, "topic_records.parquet")).num_rows
    assert all(summary == expected_summary(text) for text, summary in model_run["indexed"])


def test_summaries_come_from_the_model_on_the_executors(model_run):
    assert model_run["summariser"] == ["t5-small"]
    for text, summary in model_run["summaries"]:
        if text is None or text == "":
            assert summary == "No text"
        else:
            words = text.split()
            assert summary == (words[0].upper() if words else "EMPTY")


def test_prompts_are_cut_by_the_model_tokenizer(model_run):
    assert model_run["rules"] == ["model tokenizer"]
    for prompt, n_tokens, truncated in model_run["prompts"]:
        assert prompt.startswith("summarize: ")
        assert n_tokens <= 512
        if truncated:
            assert n_tokens == 512 and len(prompt) == 511
        else:
            assert n_tokens == len(prompt) + 1
