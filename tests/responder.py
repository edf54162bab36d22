"""An offline stand-in for a chat model, made for the tests."""

from __future__ import annotations

from collections.abc import Callable

import regex
from pyspark.sql import DataFrame

from quarry.plans.mentions import INPUT_MARKER

_WORD = regex.compile(r"[\p{L}\p{N}]+")


class DictionaryResponder:
    """Offline client answering with the dictionary's longest-match names as
    a list literal, e.g. ``['star miner', 'kart rally']``."""

    def __init__(self, alias_rows: list[tuple[str, str]]):
        table: dict[tuple[str, ...], str] = {}
        for alias, game in sorted(alias_rows):
            key = tuple(_WORD.findall(alias.lower()))
            if key and key not in table:
                table[key] = game
        self.table = table
        self.longest = max((len(k) for k in table), default=0)

    def complete(self, system: str, user: str) -> str:
        text = user.split(INPUT_MARKER, 1)[1] if INPUT_MARKER in user else user
        toks = _WORD.findall(text.lower())
        names, i = [], 0
        while i < len(toks):
            for n in range(min(self.longest, len(toks) - i), 0, -1):
                game = self.table.get(tuple(toks[i : i + n]))
                if game is not None:
                    names.append(game)
                    i += n
                    break
            else:
                i += 1
        quoted = [f'"{g}"' if "'" in g else f"'{g}'" for g in names]
        return "[" + ", ".join(quoted) + "]"


def dictionary_responder_factory(aliases: DataFrame) -> Callable[[], DictionaryResponder]:
    """A factory building the responder in each task from a broadcast copy of
    the alias dictionary."""
    rows = [(r["alias"], r["game"]) for r in aliases.select("alias", "game").collect()]
    shared = aliases.sparkSession.sparkContext.broadcast(rows)
    return lambda: DictionaryResponder(shared.value)
