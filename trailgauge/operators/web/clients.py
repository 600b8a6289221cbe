"""Traffic breakdowns by IP geolocation and user agent.

Both lookups are non-equi joins. Each is rewritten as an equi-join on a coarse key and runs once per distinct
IP or user agent, so neither lookup table has to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgauge.functions.columns import with_columns_evaluated_once, sum_or_zero
from trailgauge.functions.text import ascii_lower, ipv4_to_long
from trailgauge.functions.traffic import DEFAULT_RULES, TrafficRules
from trailgauge.operators.relational import lookup
from trailgauge.operators.web.kpis import metrics_by_ip, total_metrics
from trailgauge.storage.scratch import materialize

LAST_IPV4 = 2**32 - 1
# The range join uses bins (tiles) of 2^4, 2^8, ... addresses. Each IP block uses the smallest bin size at which it is
# at most 16 bins wide, so a very wide block costs no more than a narrow one.
TILE_BITS = range(4, 32, 4)
TILES_PER_BLOCK = 16
# Length of the signature prefix used as the join key. Shorter signatures use their first character.
SIGNATURE_KEY_LENGTH = 4
# Maximum number of signatures that can be compiled into an expression.
MAX_SIGNATURES = 20_000


def with_area(ips: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the ``area`` of the narrowest block containing each distinct ``ip``, or an empty string if unknown."""
    valid_blocks = blocks.filter(
        (F.col("first_ip") <= F.least("last_ip", F.lit(LAST_IPV4)))
        & (F.col("last_ip") >= 0)
    )
    clipped = valid_blocks.withColumns(
        {
            "low": F.greatest("first_ip", F.lit(0)),
            "high": F.least("last_ip", F.lit(LAST_IPV4)),
        }
    )
    bits = F.coalesce(
        *[
            F.when(F.col("high") - F.col("low") < TILES_PER_BLOCK << n, n)
            for n in TILE_BITS
        ]
    )
    width = F.col("last_ip").cast("decimal(20)") - F.col("first_ip").cast("decimal(20)")
    binned_blocks = clipped.withColumn("bits", bits).select(
        "bits",
        F.explode(
            F.expr("sequence(shiftright(low, bits), shiftright(high, bits))")
        ).alias("tile"),
        "low",
        "high",
        F.struct(width.alias("width"), "block_id", "area").alias("block"),
    )
    binned_ips = (
        ips.select("*", ipv4_to_long("ip").alias("number"))
        .withColumn("bits", F.explode(F.lit(list(TILE_BITS))))
        .withColumn("tile", F.expr("shiftright(number, bits)"))
    )
    narrowest_block = F.min(
        F.when(F.col("number").between(F.col("low"), F.col("high")), F.col("block"))
    )
    candidates = lookup(binned_ips, binned_blocks, ["bits", "tile"], "left")
    return candidates.groupBy(*ips.columns).agg(
        F.coalesce(narrowest_block["area"], F.lit("")).alias("area")
    )


def traffic_by_area(
    log: DataFrame, blocks: DataFrame, rules: TrafficRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate KPIs by geographic area."""
    flagged = log.withColumns(
        {"is_robot": rules.is_robot(), "is_page_view": rules.is_page_view()}
    )
    return total_metrics(with_area(metrics_by_ip(flagged, []), blocks), ["area"])


def _normalize_signatures(agent_rules: DataFrame) -> DataFrame:
    """Return each non-empty signature (``needle``) in lowercase, with a ``rule`` struct that sorts by precedence."""
    nulls_last = F.col("precedence").isNull().alias("is_last")
    rule = F.struct(nulls_last, "precedence", "rule_id", "agent_type", "agent_family")
    return agent_rules.filter(F.col("needle") != "").select(
        ascii_lower("needle").alias("needle"), rule.alias("rule")
    )


def signature_rules(agent_rules: DataFrame) -> TrafficRules:
    """Build traffic rules that detect robots the same way as :func:`classify_agents`, ignoring keywords.

    The rules work with any report, load, merge or stream. Raises ``ValueError`` above ``MAX_SIGNATURES`` signatures.
    """
    deduplicated = (
        _normalize_signatures(agent_rules)
        .groupBy("needle")
        .agg(F.min("rule").alias("rule"))
    )
    ranked = deduplicated.orderBy("rule").limit(MAX_SIGNATURES + 1).collect()
    if len(ranked) > MAX_SIGNATURES:
        raise ValueError(f"a signature list may have at most {MAX_SIGNATURES} needles")
    return TrafficRules(
        signatures=tuple(
            (signature, rule.agent_type == "robot") for signature, rule in ranked
        )
    )


def classify_agents(agents: DataFrame, agent_rules: DataFrame) -> DataFrame:
    """Return ``agent_type`` and ``agent_family`` from the first matching rule, by precedence, per ``user_agent``.

    A rule matches if its ``needle`` is a substring of the user agent. Unmatched user agents are dropped.
    """
    signature = F.col("needle")
    key_length = F.when(F.length(signature) < SIGNATURE_KEY_LENGTH, 1).otherwise(
        SIGNATURE_KEY_LENGTH
    )
    signatures = _normalize_signatures(agent_rules).withColumn(
        "piece", signature.substr(F.lit(1), key_length)
    )
    ngrams = [
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{length}}}))"))
        for length in (1, SIGNATURE_KEY_LENGTH)
    ]
    agent_ngrams = with_columns_evaluated_once(
        agents, text=ascii_lower("user_agent")
    ).withColumn("piece", F.explode(F.array_union(*ngrams)))
    return (
        lookup(agent_ngrams, signatures, ["piece"])
        .filter(F.col("text").contains(signature))
        .groupBy("user_agent")
        .agg(F.min("rule").alias("rule"))
        .select("user_agent", "rule.agent_type", "rule.agent_family")
    )


def traffic_by_agent(
    log: DataFrame, agent_rules: DataFrame, rules: TrafficRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate traffic by agent type and family, also counting the requests the keyword rule flags as robots."""
    clients = materialize(
        log.groupBy("user_agent", "ip").agg(
            F.count("*").alias("requests"), sum_or_zero("bytes").alias("bytes_served")
        )
    )
    classified_agents = classify_agents(
        clients.select("user_agent").distinct(), agent_rules
    )
    return (
        lookup(clients, classified_agents, ["user_agent"], "left")
        .fillna("", ["agent_type", "agent_family"])
        .groupBy("agent_type", "agent_family")
        .agg(
            F.sum("requests").alias("requests"),
            F.count_distinct("ip").alias("ips"),
            F.sum("bytes_served").alias("bytes_served"),
            sum_or_zero(F.when(rules.is_robot(), F.col("requests"))).alias(
                "keyword_robots"
            ),
        )
    )
