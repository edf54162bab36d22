"""Game mentions in forum posts: extraction, reports and chat training data.

Mentions come from ``quarry.operators.matching.DictionaryExtractor``: posts
and aliases are lower-cased and cut into words (maximal runs of Unicode
letters and digits); scanning from the left, the longest alias starting at a
word is taken and the scan resumes after it.  Repeated rows of one post_id
are copies and yield the post's mentions once.  ``position`` numbers a
post's mentions from 0 in text order.

Every report starts from the mention rows, which are small next to the post
text, so the post text itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.formatting import list_literal
from quarry.functions.parsing import compact_number, parse_list_literal
from quarry.functions.predicates import is_non_empty
from quarry.functions.time import utc_date
from quarry.operators.graph import connected_components
from quarry.session import ensure_spark_checkpoint_dir
from quarry.operators.matching import DictionaryExtractor
from quarry.operators.packing import pack_in_order
from quarry.operators.pairs import in_row_pairs

# Default texts of the chat training records: the system role and the
# instruction that precedes each post in the user turn.
SYSTEM_TEXT = (
    "Assistant that finds video game names in a text and answers only with a list of the names found, "
    "in lower case."
)
INSTRUCTION = (
    "The text below is a forum post. List the video game names it mentions, in lower case, in order of "
    "appearance, one item per mention. Answer [] if there is none. Input text:"
)
INPUT_MARKER = "Input text:"
# Empty or only (Unicode) white space.
BLANK_PATTERN = r"(?U)^\s*$"


def usable_posts(posts: DataFrame) -> DataFrame:
    """Posts whose content is not null, empty or blank."""
    return posts.filter(F.col("content").isNotNull() & ~F.col("content").rlike(BLANK_PATTERN))


def mention_rows(posts: DataFrame, extractor: DictionaryExtractor, carry: tuple[str, ...] = ()) -> DataFrame:
    """``post_id, carry..., position, game, alias`` for every mention."""
    return extractor.mentions(usable_posts(posts), "post_id", "content", carry=carry, entity_name="game")


def extract_game_mentions(posts: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per mention: ``post_id, position, game``."""
    return mention_rows(posts, DictionaryExtractor(aliases)).select("post_id", "position", "game")


def most_mentioned_games(posts: DataFrame, aliases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned games, ranked from 1 (ties by name)."""
    counts = mention_rows(posts, DictionaryExtractor(aliases)).groupBy("game").agg(F.count("*").alias("n_mentions"))
    top = counts.orderBy(F.col("n_mentions").desc(), F.col("game")).limit(k)
    w = Window.orderBy(F.col("n_mentions").desc(), F.col("game"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "game", "n_mentions")


def mentions_per_subreddit(posts: DataFrame, aliases: DataFrame) -> DataFrame:
    m = mention_rows(posts, DictionaryExtractor(aliases), carry=("subreddit",))
    return m.groupBy("subreddit", "game").agg(
        F.count("*").alias("n_mentions"), F.count_distinct("post_id").alias("n_posts")
    )


def subreddit_game_share_per_week(posts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each game's share of a forum's mentions, by UTC week from Monday."""
    found = mention_rows(posts, DictionaryExtractor(aliases), carry=("subreddit", "created_at"))
    week = F.trunc(utc_date("created_at"), "week").alias("week_start")
    counts = found.groupBy(week, "subreddit", "game").agg(F.count("*").alias("n_mentions"))
    all_games = F.sum("n_mentions").over(Window.partitionBy("week_start", "subreddit"))
    return counts.withColumn("share", F.col("n_mentions") / all_games)


def alias_match_counts(posts: DataFrame, aliases: DataFrame) -> DataFrame:
    """How often each alias is the one that matched."""
    m = mention_rows(posts, DictionaryExtractor(aliases))
    return m.groupBy("alias", "game").agg(F.count("*").alias("n_matches"))


def posts_without_mentions(posts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct posts with non-empty content (blank kept) and no mention."""
    found = mention_rows(posts, DictionaryExtractor(aliases)).select("post_id").distinct()
    candidates = posts.filter(is_non_empty("content")).select(
        "post_id", "subreddit", F.length("content").alias("n_chars")
    )
    return candidates.join(found, "post_id", "left_anti").dropDuplicates(["post_id"])


def games_per_post(mentions: DataFrame) -> DataFrame:
    """``post_id, games``: the distinct games of each post (bounded by the
    dictionary, so the set is small whatever the post length)."""
    return mentions.groupBy("post_id").agg(F.array_sort(F.collect_set("game")).alias("games"))


def game_co_mentions(posts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Posts mentioning each unordered pair of different games."""
    per_post = games_per_post(mention_rows(posts, DictionaryExtractor(aliases)))
    pairs = per_post.select(F.explode(in_row_pairs(F.col("games"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("game_a"), F.col("p.b").alias("game_b")).agg(
        F.count("*").alias("n_posts")
    )


def game_co_mention_components(posts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Games linked through shared posts, grouped into components named by
    their smallest game; each post links its games to its smallest one."""
    ensure_spark_checkpoint_dir(posts.sparkSession)
    per_post = games_per_post(mention_rows(posts, DictionaryExtractor(aliases))).checkpoint()
    vertices = per_post.select(F.explode("games").alias("vertex")).distinct()
    hub = F.array_min("games")
    edges = per_post.select(
        F.explode(
            F.transform(F.filter("games", lambda g: g != hub), lambda g: F.struct(g.alias("src"), hub.alias("dst")))
        ).alias("e")
    ).select("e.src", "e.dst")
    comps = connected_components(vertices, edges)
    sizes = comps.groupBy("component").agg(F.count("*").alias("n_games"))
    return comps.join(sizes, "component").select(F.col("vertex").alias("game"), "component", "n_games")


def normalised_title(c: str = "title"):
    """Lower case, runs of white space as one space, trimmed."""
    return F.trim(F.lower(F.regexp_replace(F.col(c), r"\s+", " ")))


def mentioned_games_catalog_stats(posts: DataFrame, aliases: DataFrame, games: DataFrame) -> DataFrame:
    """Mention counts of each mentioned game next to its catalog rows."""
    counts = mention_rows(posts, DictionaryExtractor(aliases)).groupBy("game").agg(F.count("*").alias("n_mentions"))
    catalog = games.select(normalised_title().alias("game"), "rating", compact_number("playing").alias("p")).groupBy(
        "game"
    ).agg(
        F.count("*").alias("n_catalog_rows"),
        F.avg("rating").alias("avg_rating"),
        F.max("p").alias("max_playing"),
    )
    return counts.join(catalog, "game", "left").select(
        "game",
        "n_mentions",
        F.coalesce("n_catalog_rows", F.lit(0)).cast("bigint").alias("n_catalog_rows"),
        "avg_rating",
        "max_playing",
    )


def answer_lists(posts: DataFrame, extractor: DictionaryExtractor) -> DataFrame:
    """``post_id, answer``: each usable post's mentions as a list literal."""
    m = mention_rows(posts, extractor)
    lists = m.groupBy("post_id").agg(F.array_sort(F.collect_list(F.struct("position", "game"))).alias("_m"))
    return lists.select("post_id", list_literal(F.transform("_m", lambda x: x["game"])).alias("answer"))


def _message(role: str, content):
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def build_chat_examples(
    posts: DataFrame,
    aliases: DataFrame,
    system: str = SYSTEM_TEXT,
    instruction: str = INSTRUCTION,
) -> DataFrame:
    """System, user and assistant training records, one per usable post."""
    extractor = DictionaryExtractor(aliases)
    distinct = usable_posts(posts).select("post_id", "content").dropDuplicates(["post_id"])
    answers = answer_lists(posts, extractor)
    rows = distinct.join(answers, "post_id", "left").withColumn("answer", F.coalesce("answer", F.lit("[]")))
    return rows.select(
        F.col("post_id").alias("example_id"),
        F.array(
            _message("system", F.lit(system)),
            _message("user", F.concat(F.lit(instruction + " "), F.col("content"))),
            _message("assistant", F.col("answer")),
        ).alias("messages"),
    )


def mention_prompts(posts: DataFrame, instruction: str = INSTRUCTION) -> DataFrame:
    """One prompt per distinct post with non-empty content (blank kept)."""
    return (
        posts.filter(is_non_empty("content"))
        .dropDuplicates(["post_id"])
        .select("post_id", F.concat(F.lit(instruction + " "), F.col("content")).alias("prompt"))
    )


def load_chat_messages(examples: DataFrame) -> DataFrame:
    """One row per message, with ``valid`` when the roles are exactly
    system, user, assistant in that order."""
    roles = F.transform("messages", lambda m: m["role"])
    expected = F.array(F.lit("system"), F.lit("user"), F.lit("assistant"))
    valid = F.coalesce(roles == expected, F.lit(False))
    return examples.select("example_id", valid.alias("valid"), F.posexplode("messages").alias("position", "m")).select(
        "example_id",
        F.col("position").cast("int").alias("position"),
        F.col("m.role").alias("role"),
        F.col("m.content").alias("content"),
        "valid",
    )


def _assistant_answer(examples: DataFrame) -> DataFrame:
    """``example_id, items, error``: the single assistant answer read as a
    list literal; ``error`` when there is no, or more than one, assistant
    message or when the answer is not a list of quoted strings."""
    assistants = F.filter(F.coalesce("messages", F.array()), lambda m: m["role"] == "assistant")
    content = F.when(F.size(assistants) == 1, assistants[0]["content"])
    parsed = parse_list_literal(content)
    ok = content.isNotNull() & parsed["ok"]
    return examples.select("example_id", F.when(ok, parsed["items"]).alias("items"), (~ok).alias("error"), "messages")


def parse_chat_answers(examples: DataFrame) -> DataFrame:
    """One row per name of each assistant answer, or one error row."""
    ans = _assistant_answer(examples)
    good = ans.filter(~F.col("error")).select(
        "example_id", F.posexplode("items").alias("position", "game"), "error"
    ).select("example_id", F.col("position").cast("int").alias("position"), "game", "error")
    bad = ans.filter(F.col("error")).select(
        "example_id",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("game"),
        "error",
    )
    return good.unionByName(bad)


def _count_common(pred, exp):
    """Sum over names of the smaller of the two occurrence counts."""
    return F.aggregate(
        F.array_distinct(exp),
        F.lit(0).cast("bigint"),
        lambda acc, name: acc
        + F.least(F.size(F.filter(pred, lambda x: x == name)), F.size(F.filter(exp, lambda x: x == name))),
    )


def mention_extractor_evaluation(examples: DataFrame, aliases: DataFrame) -> DataFrame:
    """Score the dictionary extractor against labelled chat records.

    The text is the user message after the first ``Input text:``; expected
    names are the assistant answer.  Precision and recall are micro-averaged
    over all names with repeats.
    """
    ans = _assistant_answer(examples)
    users = F.filter(F.coalesce("messages", F.array()), lambda m: m["role"] == "user")
    user_text = F.when(F.size(users) >= 1, users[0]["content"])
    marker_at = F.instr(user_text, INPUT_MARKER)
    after_marker = F.substring(user_text, marker_at + F.lit(len(INPUT_MARKER)), F.lit(1 << 30))
    text = F.when(marker_at > 0, after_marker).otherwise(user_text)
    base = ans.select(
        "example_id",
        "items",
        (F.col("error") | user_text.isNull()).alias("error"),
        text.alias("text"),
    )
    scored = base.filter(~F.col("error"))
    extractor = DictionaryExtractor(aliases)
    mentions = extractor.mentions(
        scored.select(F.col("example_id").alias("doc"), "text"), "doc", "text", entity_name="game"
    )
    predicted = mentions.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("position", "game"))).alias("_p"))
    joined = scored.join(predicted, scored["example_id"] == predicted["doc"], "left").select(
        F.col("items").alias("exp"),
        F.coalesce(F.transform("_p", lambda x: x["game"]), F.array().cast("array<string>")).alias("pred"),
    )
    per = joined.select(
        F.size("exp").alias("n_exp"),
        F.size("pred").alias("n_pred"),
        _count_common(F.col("pred"), F.col("exp")).alias("matched"),
        (F.col("pred") == F.col("exp")).alias("exact"),
    )
    totals = per.agg(
        F.count("*").alias("n_examples"),
        F.count(F.when(F.col("exact"), 1)).alias("n_exact"),
        F.sum("matched").alias("matched"),
        F.sum("n_pred").alias("n_pred"),
        F.sum("n_exp").alias("n_exp"),
    )
    n_errors = base.agg(F.count(F.when(F.col("error"), 1))).scalar()
    return totals.select(
        "n_examples",
        n_errors.alias("n_errors"),
        "n_exact",
        F.when(F.col("n_pred") > 0, F.col("matched") / F.col("n_pred")).alias("precision"),
        F.when(F.col("n_exp") > 0, F.col("matched") / F.col("n_exp")).alias("recall"),
    )


def prompt_packing(posts: DataFrame, limit: int = 4000, partitions: int | None = None) -> DataFrame:
    """Consecutive posts (in post_id order) packed into prompts of at most
    ``limit`` code points, contents joined by newlines, so one model call can
    serve several posts."""
    distinct = posts.filter(is_non_empty("content")).dropDuplicates(["post_id"])
    packed = pack_in_order(distinct, "post_id", "content", limit, partitions)
    return packed.select(
        F.col("group_id").cast("bigint").alias("group_id"),
        F.col("n_posts").cast("int").alias("n_posts"),
        F.col("first_id").alias("first_post_id"),
        F.col("last_id").alias("last_post_id"),
        "text",
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating what some jobs return, used by the tests.

MENTION_PROMPTS_SQL = f"""
SELECT DISTINCT ON (post_id) post_id, '{INSTRUCTION}' || ' ' || content AS prompt
FROM posts WHERE content IS NOT NULL AND content <> ''
"""

LOAD_CHAT_MESSAGES_SQL = """
WITH e AS (
  SELECT example_id, messages,
    coalesce(list_transform(messages, lambda m: m.role) = ['system', 'user', 'assistant'], false) AS valid
  FROM chat_examples
), idx AS (SELECT example_id, messages, valid, generate_subscripts(messages, 1) AS i FROM e)
SELECT example_id, CAST(i - 1 AS INTEGER) AS position, messages[i].role AS role,
       messages[i].content AS content, valid
FROM idx
"""
