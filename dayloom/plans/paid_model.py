"""Learning the paid flag from behaviour, to score users whose flag is unknown."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    unwrap_udt,
    xxhash64,
    zip_with,
)

from dayloom.plans.users import count_user_rows
from dayloom.schemas import STRING, USER_ID, optional
from dayloom.workspace import materialize

# The event columns whose mix describes a user, and the number of slots their values hash to.
_CATEGORICAL_COLUMNS = ("event_name", "device.platform")
_NUM_HASH_BUCKETS = 2**14

# A user's mix counts for less the fewer events it has, as if this many neutral ones were added.
_PRIOR_EVENTS = 20.0


def predict_paid_flags(
    events: DataFrame, users: DataFrame, hold_out: Column
) -> DataFrame:
    """Return for every active id its `label`, `held_out` and `paid_score`, from 0 to 1.

    The label is the id's flag where its non-null flags agree. Labelled ids for which `hold_out`
    is true are kept from training, so that they can measure the model. The model is a logistic
    regression; without examples of both labels, the score is the smoothed share of paid ones.
    """
    label = expr(
        "CASE WHEN (paid_rows > 0) != (free_rows > 0) THEN paid_rows > 0 END AS label"
    )
    labels = count_user_rows(users).select(USER_ID, label)
    examples = build_user_features(events).join(labels, USER_ID, "left")
    examples = materialize(
        examples.withColumn("held_out", col("label").isNotNull() & hold_out)
    )
    score = _fit_score_expression(examples.filter("label IS NOT NULL AND NOT held_out"))
    return examples.select(USER_ID, "label", "held_out", score.alias("paid_score"))


def build_user_features(events: DataFrame) -> DataFrame:
    """Return per id a sparse vector of `features`: how much it plays, and in what mix.

    Every value of every trait is hashed to a slot, which holds its share of the id's events.
    """
    slots = [
        pmod(xxhash64(lit(name), name), lit(_NUM_HASH_BUCKETS)).cast("int")
        for name in _CATEGORICAL_COLUMNS
    ]
    hits = events.dropna(subset=USER_ID).select(
        USER_ID, explode(array(*slots)).alias("slot")
    )
    per_slot = hits.groupBy(USER_ID, "slot").count()
    mixes = per_slot.groupBy(USER_ID).agg(
        sort_array(collect_list(struct("slot", "count"))).alias("mix"),
        (F.sum("count") / len(_CATEGORICAL_COLUMNS)).alias("total"),
    )
    total = col("total")
    counts = array_append(col("mix.count").cast("array<double>"), total)
    shares = transform(counts, lambda count: count / (total + _PRIOR_EVENTS))
    sparse = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(_NUM_HASH_BUCKETS + 2).alias("size"),
        concat("mix.slot", lit([_NUM_HASH_BUCKETS, _NUM_HASH_BUCKETS + 1])).alias(
            "indices"
        ),
        array_append(shares, log(total)).alias("values"),
    )
    # SQL can't make a sparse vector, but takes its stored form back from Arrow as one.
    stored = mixes.select(USER_ID, sparse.alias("features"))
    schema = optional(user_pseudo_id=STRING, features=VectorUDT())
    return stored.mapInArrow(lambda batches: batches, schema)


def _fit_score_expression(training: DataFrame) -> Column:
    """Fit the model and return it as an expression over `features`."""
    total, paid = training.agg(F.count("*"), count_if("label")).first()
    if paid in (0, total):
        return lit((paid + 1) / (total + 2))
    learner = LogisticRegression(regParam=0.02, maxIter=50, tol=1e-4)
    model = learner.fit(training.select("features", col("label").cast("double")))
    # Sent as one text, the weights take a single call to the JVM instead of one each.
    listed = ",".join(map(repr, model.coefficients.toArray().tolist()))
    weights = split(lit(listed), ",").cast("array<double>")
    features = unwrap_udt("features")
    terms = zip_with(
        features["indices"], features["values"], lambda slot, x: weights[slot] * x
    )
    return 1 / (
        1 + exp(-aggregate(terms, lit(model.intercept), lambda sum_, x: sum_ + x))
    )
