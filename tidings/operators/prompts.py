"""Model prompts: ``summarize: `` plus the text, cut to the model's input limit (512 tokens, prefix and the
end-of-sequence token included).

With the model's own tokenizer installed the cut is exact (a pandas UDF on the executors). Otherwise a
JVM-side approximation counts words, numbers and single punctuation marks as one token each; sub-word
tokenisation can only produce more tokens than that, and the model backend always truncates exactly again.
"""

from __future__ import annotations

import importlib.util
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.operators.summarize import T5_MAX_INPUT_TOKENS, T5_MODEL, T5_PREFIX
from tidings.session import ship_package

# One approximate token: a run of letters (with marks), a run of digits, or one other visible character.
APPROX_TOKEN = r"[\p{L}\p{M}]++|\p{N}++|[^\s\p{L}\p{M}\p{N}]"

_TOKENIZERS: dict[str, object] = {}


def tokenizer_available() -> bool:
    return importlib.util.find_spec("transformers") is not None


def approx_prompt(text: Column, max_tokens: int = T5_MAX_INPUT_TOKENS) -> Column:
    """Struct ``prompt, n_tokens, truncated`` using the approximate token rule (JVM-side)."""
    full = F.concat(F.lit(T5_PREFIX), text)
    budget = max_tokens - 1
    count = F.size(F.regexp_extract_all(full, F.lit(APPROX_TOKEN), 0)) + 1
    head = F.regexp_extract(full, r"^(?:\s*+(?:" + APPROX_TOKEN + r")){0," + str(budget) + r"}+", 0)
    truncated = count > max_tokens
    return F.struct(
        F.when(truncated, head).otherwise(full).alias("prompt"),
        F.least(count, F.lit(max_tokens)).alias("n_tokens"),
        truncated.alias("truncated"),
    )


def exact_prompt_udf(model_name: str = T5_MODEL, max_tokens: int = T5_MAX_INPUT_TOKENS):
    schema = T.StructType(
        [
            T.StructField("prompt", T.StringType()),
            T.StructField("n_tokens", T.IntegerType()),
            T.StructField("truncated", T.BooleanType()),
        ]
    )

    @F.pandas_udf(schema)
    def prompts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tok = _TOKENIZERS.get(model_name)
        if tok is None:
            from transformers import AutoTokenizer

            tok = _TOKENIZERS[model_name] = AutoTokenizer.from_pretrained(model_name)
        for texts in batches:
            full = [T5_PREFIX + t for t in texts.fillna("")]
            ids = tok(full, add_special_tokens=True)["input_ids"]
            cut = [x[: max_tokens - 1] for x in ids]
            yield pd.DataFrame(
                {
                    "prompt": [tok.decode(c, skip_special_tokens=True) if len(i) > max_tokens else f
                               for c, i, f in zip(cut, ids, full)],
                    "n_tokens": [min(len(i), max_tokens) for i in ids],
                    "truncated": [len(i) > max_tokens for i in ids],
                }
            )

    return prompts


def model_prompts(messages: DataFrame, keep: tuple[str, ...] = ("id_chat", "id_message")) -> DataFrame:
    """Per message with text: its prompt, token count (capped at the limit) and whether it was cut."""
    rows = messages.where(F.col("text").isNotNull() & (F.col("text") != ""))
    if tokenizer_available():
        ship_package(messages.sparkSession)
        built = exact_prompt_udf()(F.col("text"))
        method = "model tokenizer"
    else:
        built = approx_prompt(F.col("text"))
        method = "approximate"
    return rows.select(*keep, built.alias("p")).select(*keep, "p.*", F.lit(method).alias("token_rule"))
