"""Tool calls of conversations: linked to their results, put in order, checked
against the tools' schemas, and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txaudit.session import materialize


def canonical_json(text: Column) -> Column:
    """``text`` as JSON without blanks and with sorted keys at every level; null
    if it isn't JSON or repeats a key."""
    return F.to_json(F.try_parse_json(text))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``nth``: which of the rows with its id in the conversation a
    row is, by turn and then by all columns; null without an id."""
    rest = [c for c in rows.columns if c not in ("conv_id", "call_id", "turn")]
    order = Window.partitionBy("conv_id", "call_id").orderBy("turn", *rest)
    return rows.where("call_id IS NOT NULL").withColumn("nth", F.row_number().over(order)) \
        .unionByName(rows.where("call_id IS NULL").withColumn("nth", F.lit(None).cast("int")))


def _repeated_levels(calls: DataFrame) -> DataFrame:
    """``call_levels`` of numbered calls. Where ids repeat, ``after`` means the
    latest call of that id up to the call's own turn, or else the first."""
    calls = calls.where("call_id IS NOT NULL")
    named = calls.select("conv_id", F.col("call_id").alias("name"), "turn", F.lit(0).alias("asks"),
                         F.col("nth").alias("made"), "call_id", "nth")
    asking = calls.where("after IS NOT NULL").select(
        "conv_id", F.col("after").alias("name"), "turn", F.lit(1).alias("asks"),
        F.lit(None).cast("int").alias("made"), "call_id", "nth")
    so_far = Window.partitionBy("conv_id", "name").orderBy("turn", "asks", "made").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    key = lambda nth, name: F.concat_ws(" ", nth.cast("string"), name)
    links = named.unionByName(asking).withColumn(
        "latest", F.coalesce(F.max("made").over(so_far), F.lit(1)))
    unique = links.groupBy("conv_id", "call_id", "nth").agg(
        F.max(F.when(F.col("asks") == 1, key(F.col("latest"), F.col("name")))).alias("after"))
    levels = call_levels(unique.select(
        "conv_id", key(F.col("nth"), F.col("call_id")).alias("call_id"), "after"))
    parts = F.split("call_id", " ", 2)
    return levels.select("conv_id", parts[1].alias("call_id"), parts[0].cast("int").alias("nth"),
                         "level")


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level``: how many calls a call builds on
    through ``after``, the id of the call whose result it uses. All calls of a
    level come after those of the levels before. A call on a circle has no
    level; one after an unknown call starts at 0.

    Each round doubles the distance looked back, so a chain of n calls takes
    log2(n) rounds.
    """
    ids = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    state = materialize(calls.select("conv_id", "call_id", "after").join(
        ids, ["conv_id", "after"], "left").select(
        "conv_id", "call_id", F.when(F.col("known"), F.col("after")).alias("back"),
        F.when(F.col("known"), 1).otherwise(0).cast("long").alias("level")))
    open_calls = state.where("back IS NOT NULL").count()
    reach = 1
    while open_calls and reach <= 2 * open_calls:
        earlier = state.select("conv_id", F.col("call_id").alias("back"),
                               F.col("back").alias("further"), F.col("level").alias("more"))
        moved = state.where("back IS NOT NULL").join(earlier, ["conv_id", "back"]).select(
            "conv_id", "call_id", F.col("further").alias("back"),
            (F.col("level") + F.col("more")).alias("level"))
        state = materialize(state.where("back IS NULL").unionByName(moved))
        reach *= 2
        if state.where("back IS NOT NULL").isEmpty():
            break
    return state.select("conv_id", "call_id", F.when(F.col("back").isNull(), F.col("level"))
                        .alias("level"))


def argument_errors(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``calls`` with ``errors``: what is wrong with ``arguments`` by ``schemas``
    (``tool``, ``parameter``, ``type``, ``required``), sorted; empty if nothing.

    Types are string, integer, number, boolean, array and object.
    """
    tools = schemas.groupBy("tool").agg(F.map_from_entries(F.collect_set(F.struct(
        "parameter", F.struct("type", "required")))).alias("parameters"))
    args = F.from_json("arguments", "map<string,variant>")
    df = calls.join(tools, "tool", "left").withColumn("args", args)
    kind = lambda v: F.regexp_replace(F.regexp_replace(F.regexp_replace(
        F.lower(F.schema_of_variant(v)), "^(bigint)$", "integer"),
        r"^(decimal.*|double|float)$", "number"), "^(array|object|string|boolean|void).*", "$1")
    given, wanted = F.map_keys("args"), F.map_keys("parameters")
    wrong = F.filter(F.array_intersect(given, wanted), lambda p: ~(
        (kind(F.col("args")[p]) == F.col("parameters")[p]["type"])
        | ((kind(F.col("args")[p]) == "integer") & (F.col("parameters")[p]["type"] == "number"))))
    missing = F.filter(wanted, lambda p: F.col("parameters")[p]["required"]
                       & ~F.array_contains(given, p))
    note = lambda what, names: F.transform(names, lambda p: F.concat(F.lit(what), p))
    errors = (F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
              .when(F.col("args").isNull() | F.try_parse_json("arguments").isNull(),
                    F.array(F.lit("arguments are no JSON object")))
              .otherwise(F.sort_array(F.concat(
                  note("missing ", missing), note("unknown ", F.array_except(given, wanted)),
                  note("wrong type of ", wrong)))))
    return df.withColumn("errors", errors).drop("args", "parameters")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, and per result without one; no row is left out.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``after``, ``tool`` and
    ``arguments``; ``results`` has ``conv_id``, ``call_id``, ``turn`` and
    ``content``. Out come ``conv_id``, ``call_id``, ``nth``, ``level`` and ``turn``
    (which order a conversation's calls), ``status`` (``linked``, ``unanswered``,
    ``orphan`` result, ``repeated`` result, ``circular`` or ``no id``), ``errors`` and ``message``, canonical
    JSON of the call and its result.

    Where calls or results repeat an id, the ``nth`` call by turn belongs to the
    nth result; a further result without a call is ``repeated``. Rows without an id
    have no level. Null conversations are one of their own.
    """
    kind = calls.schema["conv_id"].dataType.simpleString()
    keyed = lambda rows: rows.withColumn("conv_id", F.to_json(F.struct("conv_id")))
    names = ("conv_id", "call_id", "turn")
    calls = materialize(_numbered(keyed(calls.select(*names, "after", "tool", "arguments"))))
    results = _numbered(keyed(results.select(*names, "content"))).select(
        "conv_id", "call_id", "nth", F.col("turn").alias("result_turn"), "content",
        F.lit(True).alias("answered"))
    key = ["conv_id", "call_id", "nth"]
    checked = argument_errors(calls, schemas).join(_repeated_levels(calls), key, "left")
    both = checked.withColumn("called", F.lit(True)).join(results, key, "full")
    status = (F.when(F.col("call_id").isNull(), "no id")
              .when(F.col("called").isNull(), F.when(F.col("nth") > 1, "repeated").otherwise("orphan"))
              .when(F.col("level").isNull(), "circular")
              .when(F.col("answered").isNull(), "unanswered").otherwise("linked"))
    quoted = lambda c: F.regexp_extract(F.to_json(F.struct(F.col(c).alias("v"))),
                                        r"(?s)^\{\"v\":(.*)\}$", 1)
    arguments = F.coalesce(canonical_json(F.col("arguments")), quoted("arguments"))
    field = lambda name, value: F.when(value.isNotNull() & (value != ""),
                                       F.concat(F.lit(f'"{name}":'), value))
    message = F.concat(F.lit("{"), F.concat_ws(
        ",", field("arguments", arguments), field("id", quoted("call_id")),
        field("result", quoted("content")), field("tool", quoted("tool"))), F.lit("}"))
    return both.select(
        F.from_json("conv_id", f"conv_id {kind}")["conv_id"].alias("conv_id"), "call_id", "nth", "level",
        F.coalesce("turn", "result_turn").alias("turn"),
        status.alias("status"), "errors", message.alias("message"))
