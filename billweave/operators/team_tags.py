"""Team tags: whose untagged line items probably are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billweave.schema import COST, PERIOD, SOURCE_FILE, TEAM_TAG, TENANT, USAGE_ID
from billweave.session import join_small

RESOURCE = "line_item_resource_id"
# What a line item shares with tagged ones, from the strongest hint to the weakest.
HINTS = {"by_resource": [TENANT, RESOURCE], "by_account": [TENANT, USAGE_ID], "by_tenant": [TENANT]}


def most_frequent(lines: str) -> Column:
    """The team with most of the counted lines (of equals, the first in order), with its and all teams' lines."""
    count = F.col(lines)
    first = F.min(F.when(count > 0, F.struct((-count).alias("minus_lines"), F.col("team"))))
    return F.struct(first["team"].alias("team"), (-first["minus_lines"]).alias("lines"), F.sum(count).alias("all_lines")).alias(lines)


def suggest_team_tags(line_items: DataFrame, tag: str = TEAM_TAG) -> DataFrame:
    """A team for every untagged line item, and a test of the method on the tenant's last month.

    A line item gets the most frequent tag of its resource, else of its account, else of its
    tenant. Untagged line items (kind 'suggestion') learn from all months; tagged ones of the
    last month (kind 'test') only from the months before it. The confidence is the team's share
    of the tagged line items looked at, with the next weaker hint's confidence counted as one
    more line item, so that a single tag doesn't pass for certainty. Without any tag to
    learn from, the team is null and the confidence 0. Null and empty tags and resources are absent.

    Tags are counted per account, resource and month first; what is joined by its key is only
    the table of resources.
    """
    filled = {"team": F.when(F.col(tag) != "", F.col(tag)), RESOURCE: F.when(F.col(RESOURCE) != "", F.col(RESOURCE))}
    rows = line_items.withColumns(filled)
    counts = rows.groupBy(TENANT, USAGE_ID, RESOURCE, PERIOD, "team").agg(F.count(F.lit(1)).alias("lines")).checkpoint()
    last = counts.groupBy(TENANT).agg(F.max(PERIOD).alias("last_period")).checkpoint()
    earlier = F.when(F.col(PERIOD) < F.col("last_period"), F.col("lines")).otherwise(0)
    tagged = join_small(counts.where("team IS NOT NULL"), last, TENANT).withColumn("earlier", earlier)

    asked = join_small(rows, last, TENANT).where(F.col("team").isNull() | (F.col(PERIOD) == F.col("last_period")))
    for hint, keys in HINTS.items():
        per_team = tagged.dropna(subset=keys).groupBy(*keys, "team").agg(F.sum("lines").alias("lines"), F.sum("earlier").alias("earlier"))
        best = per_team.groupBy(*keys).agg(F.struct(most_frequent("lines"), most_frequent("earlier")).alias(hint))
        if hint == "by_resource":
            # Line items without a resource stay out of the join, where they would meet under one null key.
            with_resource, without = asked.where(F.col(RESOURCE).isNotNull()), asked.where(F.col(RESOURCE).isNull())
            asked = with_resource.join(best, keys, "left").unionByName(without, allowMissingColumns=True)
        else:
            asked = join_small(asked, best, keys)

    is_test = F.col("team").isNotNull()
    team, confidence = F.lit(None).cast("string"), F.lit(0.0)
    for hint in reversed(HINTS):
        found = F.when(is_test, F.col(hint)["earlier"]).otherwise(F.col(hint)["lines"])
        weaker = F.when(team.isNotNull(), 1).otherwise(0)
        share = (found["lines"] + confidence) / (found["all_lines"] + weaker)
        confidence = F.when(found["team"].isNotNull(), share).otherwise(confidence)
        team = F.coalesce(found["team"], team)
    return asked.select(
        TENANT,
        SOURCE_FILE,
        PERIOD,
        "identity_line_item_id",
        USAGE_ID,
        COST,
        F.when(is_test, "test").otherwise("suggestion").alias("kind"),
        F.col("team").alias("actual_team"),
        team.alias("suggested_team"),
        confidence.cast("double").alias("confidence"),
    )
