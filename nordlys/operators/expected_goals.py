"""The chance of a shot to become a goal, learned from all shots."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordlys.sources.shots import GOAL, HOME

SHOT_TRAITS = ["shotID", "season", "homeTeamCode", "awayTeamCode", "location", "shotType", "team", "period", "isPlayOffGame", "homeTeamGoals", "awayTeamGoals", "event"]
# Leads and overtime periods beyond these count like them.
_MOST_LEAD, _OVERTIME = 3, 4


def _traits() -> dict[str, Column]:
    """What a chance may depend on, each as a short text; null is a value of its own."""
    lead = F.when(F.col("team") == HOME, F.col("homeTeamGoals") - F.col("awayTeamGoals")).otherwise(F.col("awayTeamGoals") - F.col("homeTeamGoals"))
    values = {
        "location": F.col("location"),
        "shotType": F.col("shotType"),
        "team": F.col("team"),
        "period": F.least("period", F.lit(_OVERTIME)),
        "playoff": F.col("isPlayOffGame"),
        "lead": F.greatest(F.lit(-_MOST_LEAD), F.least(lead, F.lit(_MOST_LEAD))),
    }
    return {f"{name}_is": F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("none")) for name, value in values.items()}


def expected_goals(shots: DataFrame) -> DataFrame:
    """Every distinct shot with its team, whether it was a goal, and its chance.

    ``shots`` holds distinct shots and is read twice. A logistic regression without penalty
    gives each trait value a weight, so over the shots of any one value (a shot type,
    overtime) the chances add up to the goals. It is fitted on the counts of shots and goals
    for each combination of traits; these are a few thousand however many shots there are.
    """
    traits = _traits()
    goal = F.when(F.col("event") == GOAL, 1).otherwise(0).alias("goal")
    shooter = F.when(F.col("team") == HOME, F.col("homeTeamCode")).otherwise(F.col("awayTeamCode")).alias("teamCode")
    rated = shots.select("shotID", "season", shooter, goal, *[c.alias(n) for n, c in traits.items()])
    kinds = rated.groupBy(*traits).agg(F.count("*").alias("shots"), F.sum("goal").alias("goals")).persist()
    goals, total = kinds.agg(F.coalesce(F.sum("goals"), F.lit(0)), F.coalesce(F.sum("shots"), F.lit(0))).first()
    if 0 < goals < total:
        outcomes = F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("goals").cast("double").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("shots") - F.col("goals")).cast("double").alias("weight")),
        )
        examples = kinds.select(*traits, F.inline(outcomes)).where("weight > 0").coalesce(1)
        # A trait with one value tells nothing, and the encoder takes no such column.
        varied = kinds.agg(*[F.count_distinct(t).alias(t) for t in traits]).first().asDict()
        used = [t for t in traits if varied[t] > 1]
        numbers, flags = [f"{t}_no" for t in used], [f"{t}_flags" for t in used]
        stages = [StringIndexer(inputCols=used, outputCols=numbers), OneHotEncoder(inputCols=numbers, outputCols=flags)] if used else []
        chances = _fitted(examples, kinds, stages, flags)
    else:
        chances = kinds.withColumn("chance", F.lit(float(goals > 0)))
    known = F.broadcast(chances.select(*traits, "chance"))
    return rated.join(known, list(traits)).select("shotID", "season", "teamCode", "goal", "chance")


def _fitted(examples: DataFrame, kinds: DataFrame, stages: list, flags: list[str]) -> DataFrame:
    regression = LogisticRegression(weightCol="weight", maxIter=200, tol=1e-9, standardization=False)
    model = Pipeline(stages=[*stages, VectorAssembler(inputCols=flags, outputCol="features"), regression]).fit(examples)
    return model.transform(kinds).withColumn("chance", vector_to_array("probability")[1])


def team_summary(chances: DataFrame) -> DataFrame:
    """Shots, goals and summed chances of every season and team."""
    return chances.groupBy("season", "teamCode").agg(
        F.count("*").alias("shots"), F.sum("goal").alias("goals"), F.sum("chance").alias("expected_goals")
    )
