"""Mention extraction by a chat language model.

One model call per post.  Calls run on the executors inside
``mapInPandas``, one client per task, so the number of concurrent calls is the
number of tasks (bounded with ``max_parallel_calls``).  Replies are written
to reliable storage before they are parsed, so a retried or repeated stage
never calls the model twice for the same post.  Model failures and replies
that are not a list of quoted names are kept in an ``error`` column.

``HttpChatClient`` posts to a chat-completions endpoint supplied by the
  caller (URL, model name and key are arguments; nothing is built in).
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.parsing import parse_list_literal
from quarry.session import ensure_spark_checkpoint_dir
from quarry.plans.mentions import INSTRUCTION, SYSTEM_TEXT, mention_prompts

REPLY_SCHEMA = "post_id string, reply string, error string"


class ChatClient(Protocol):
    def complete(self, system: str, user: str) -> str: ...


class HttpChatClient:
    """Chat-completions client over HTTP; sampling settings default to a
    temperature of 0.6, 256 tokens and top_p 1 with no penalties."""

    def __init__(
        self,
        url: str,
        model: str,
        api_key: str | None = None,
        temperature: float = 0.6,
        max_tokens: int = 256,
        top_p: float = 1.0,
        timeout: float = 60.0,
    ):
        self.url, self.model, self.api_key = url, model, api_key
        self.params = {
            "temperature": temperature,
            "max_tokens": max_tokens,
            "top_p": top_p,
            "frequency_penalty": 0,
            "presence_penalty": 0,
        }
        self.timeout = timeout

    def complete(self, system: str, user: str) -> str:
        body = {
            "model": self.model,
            "messages": [{"role": "system", "content": system}, {"role": "user", "content": user}],
            **self.params,
        }
        headers = {"Content-Type": "application/json"}
        if self.api_key:
            headers["Authorization"] = f"Bearer {self.api_key}"
        req = urllib.request.Request(self.url, data=json.dumps(body).encode(), headers=headers)
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            payload = json.load(resp)
        return payload["choices"][0]["message"]["content"]


def call_model(
    prompts: DataFrame,
    client_factory: Callable[[], ChatClient],
    system: str = SYSTEM_TEXT,
    max_parallel_calls: int | None = None,
) -> DataFrame:
    """``post_id, reply, error`` for ``post_id, prompt`` rows: one call each,
    spread over ``max_parallel_calls`` tasks (by default one for each core)."""
    prompts = prompts.repartition(max_parallel_calls or prompts.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            replies, errors = [], []
            for prompt in pdf["prompt"]:
                try:
                    replies.append(client.complete(system, prompt))
                    errors.append(None)
                except Exception as exc:  # the failure is kept as data
                    replies.append(None)
                    errors.append(f"model call failed: {type(exc).__name__}: {exc}")
            yield pd.DataFrame({"post_id": pdf["post_id"], "reply": replies, "error": errors})

    return prompts.select("post_id", "prompt").mapInPandas(run, REPLY_SCHEMA)


def parse_replies(replies: DataFrame) -> DataFrame:
    """``post_id, position, game, error``: one row per name of a good reply;
    one row with ``error`` for a failed call or an unreadable reply; a reply
    of ``[]`` gives no rows."""
    parsed = replies.select("post_id", "error", parse_list_literal("reply").alias("p"), "reply")
    readable = F.col("error").isNull() & F.col("reply").isNotNull() & F.col("p.ok")
    good = parsed.filter(readable).select(
        "post_id", F.posexplode("p.items").alias("position", "game")
    ).select("post_id", F.col("position").cast("int").alias("position"), "game", F.lit(None).cast("string").alias("error"))
    bad = parsed.filter(~readable).select(
        "post_id",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("game"),
        F.coalesce("error", F.lit("reply is not a list of quoted names")).alias("error"),
    )
    return good.unionByName(bad)


def model_mentions(
    posts: DataFrame,
    client_factory: Callable[[], ChatClient],
    instruction: str = INSTRUCTION,
    system: str = SYSTEM_TEXT,
    max_parallel_calls: int | None = None,
) -> DataFrame:
    """Batch extraction with a model: replies are checkpointed to reliable
    storage, then parsed."""
    ensure_spark_checkpoint_dir(posts.sparkSession)
    prompts = mention_prompts(posts, instruction)
    replies = call_model(prompts, client_factory, system, max_parallel_calls).checkpoint()
    return parse_replies(replies)
