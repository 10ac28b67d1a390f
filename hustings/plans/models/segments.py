"""K-means clustering of cities by party vote share."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from hustings.functions.votes import PARTY_GROUPS, party_group
from hustings.operators.ballots import with_candidates, with_voters
from hustings.session import run_concurrently
from hustings.sources.datasets import scan_tables
from hustings.sources.scratch import cached, materialize

_SHARE_COLUMNS = {party: f"{party.lower()}_share" for party in PARTY_GROUPS}
_NUM_KMEANS_RUNS = 4


def segment_cities(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Return each city's party shares and k-means segment, weighting cities by vote count."""
    location_cols = ["address_state", "address_city"]
    enriched_votes = with_voters(
        with_candidates(votes, candidates, "party_affiliation"),
        voters.dropna(subset=location_cols),
        *location_cols,
    )
    shares = [
        (count_if(party_group() == party) / count("*")).alias(name)
        for party, name in _SHARE_COLUMNS.items()
    ]
    cities = materialize(
        enriched_votes.groupBy(location_cols).agg(
            count("*").alias("ledger_rows"), *shares
        )
    )

    assembler = VectorAssembler(
        inputCols=list(_SHARE_COLUMNS.values()), outputCol="features"
    )
    distinct_shares = cities.groupBy(*_SHARE_COLUMNS.values()).agg(
        F.sum("ledger_rows").alias("weight")
    )
    with cached(assembler.transform(distinct_shares)) as points:
        num_segments = min(num_segments, points.count())
        if num_segments < 2:
            return cities.withColumn("segment", lit(0))
        model = _fit_best_kmeans(points, num_segments)
    return model.transform(assembler.transform(cities)).drop("features")


def _fit_best_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Return the best model over several seeds, since one run can reach a poor local optimum or leave a cluster empty."""

    def fit_with_seed(seed: int) -> KMeansModel:
        # Use one initialisation step per cluster so that even very close points get separate centroids.
        estimator = KMeans(
            k=num_segments,
            initSteps=num_segments,
            weightCol="weight",
            predictionCol="segment",
            tol=0.005,
        )
        return estimator.setSeed(seed).fit(points)

    def empty_clusters_and_cost(model: KMeansModel) -> tuple[int, float]:
        return (
            num_segments - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    return min(
        run_concurrently(
            points.sparkSession,
            *(partial(fit_with_seed, seed) for seed in range(_NUM_KMEANS_RUNS)),
        ),
        key=empty_clusters_and_cost,
    )


def city_voting_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into up to four segments, for reporting and for selecting comparable cities."""
    return segment_cities(
        *scan_tables(spark, data_dir, "votes", "voters", "candidates")
    )
