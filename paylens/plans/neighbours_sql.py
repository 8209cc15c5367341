"""DuckDB reference queries for the k-NN jobs. They compare all pairs, so are only suitable for small tables."""

from paylens.plans.studies import NUMERIC_FEATURES_1_5, ROLE_COLUMNS_1_4
from paylens.plans.studies_sql import (
    COMPLETE_STAFF,
    PACKAGE_RANGE_STARTS,
    expand_template,
)

_EUCLIDEAN_DISTANCE = f"""round(sqrt({expand_template("(q.@ - t.@) ** 2", NUMERIC_FEATURES_1_5, " + ")}), 6)"""
_ROLE_DISTANCE = "(q.age - t.age) ** 2 + " + expand_template(
    "if(q.slot_@ IS NOT DISTINCT FROM t.slot_@, 0, (q.slot_@ IS NOT NULL)::INT + (t.slot_@ IS NOT NULL)::INT)",
    ROLE_COLUMNS_1_4,
    " + ",
)

_POINTS = f"SELECT *, employee AS id, pay_label AS label FROM ({COMPLETE_STAFF})"
_LABELLED_POINTS = f"SELECT * FROM ({_POINTS}) WHERE label IS NOT NULL"
_STAFF_WITH_PAY_RANGE = f"""
SELECT *, employee AS id, narrow_range AS label FROM ({PACKAGE_RANGE_STARTS}) WHERE package IS NOT NULL AND age IS NOT NULL
"""
_ROLE_ENCODING = expand_template(
    "if(@ IN (SELECT @ FROM ranged) AND @ > (SELECT min(@) FROM ranged), @, NULL) AS slot_@",
    ROLE_COLUMNS_1_4,
)


def _votes_query(from_clause: str, distance_expr: str, min_k: int, max_k: int) -> str:
    """Build a k-NN majority vote query returning (id, label, k, predicted, vote_share).

    ``from_clause`` must join query rows aliased as ``q`` to training rows aliased as ``t``.
    """
    return f"""
    SELECT id, label, k::INT AS k, vote AS predicted, count(*) / sum(count(*)) OVER (PARTITION BY id, k) AS vote_share
    FROM (
        SELECT q.id, q.label, t.label AS vote, row_number() OVER (PARTITION BY q.id ORDER BY {distance_expr}, t.id) AS place
        FROM {from_clause} QUALIFY place <= {max_k}
    ) JOIN range({min_k}, {max_k + 1}) counts(k) ON place <= k
    GROUP BY id, label, counts.k, vote
    QUALIFY row_number() OVER (PARTITION BY id, counts.k ORDER BY count(*) DESC, vote) = 1
    """


def _label_votes_query(join_condition: str, min_k: int, max_k: int) -> str:
    return _votes_query(
        f"points q JOIN points t ON {join_condition}", _EUCLIDEAN_DISTANCE, min_k, max_k
    )


PAY_LABEL_VOTES = f"""
WITH points AS (SELECT *, label IS NOT NULL AND id % 5 <> 0 AS trains FROM ({_POINTS}))
SELECT id AS employee, k, label AS pay_label, predicted AS predicted_label, vote_share
FROM ({_label_votes_query("t.trains AND NOT q.trains", 2, 6)})
"""

ACCURACY_BY_K = f"""
WITH points AS ({_LABELLED_POINTS})
SELECT k, count(*) FILTER (id % 4 <> 0) AS train_rows, count(*) FILTER (id % 4 = 0) AS test_rows,
       avg((label = predicted)::INT) FILTER (id % 4 <> 0) AS train_accuracy,
       avg((label = predicted)::INT) FILTER (id % 4 = 0) AS test_accuracy
FROM ({_label_votes_query("t.id % 4 <> 0", 1, 10)}) GROUP BY k
"""

FOLD_ACCURACIES = f"""
WITH points AS (
    SELECT *, ((row_number() OVER (PARTITION BY label ORDER BY id) - 1) % 5 + 1)::INT AS fold FROM ({_LABELLED_POINTS})
), scores AS (
    SELECT k, fold, avg((votes.label = predicted)::INT) AS accuracy,
           avg(accuracy) OVER (PARTITION BY k) AS mean_accuracy
    FROM ({_label_votes_query("q.fold <> t.fold", 1, 24)}) votes JOIN points USING (id) GROUP BY k, fold
)
SELECT *, k = first(k) OVER (ORDER BY round(mean_accuracy, 9) DESC, k) AS is_best FROM scores
"""

CONFUSION_MATRICES = f"""
WITH points AS ({_LABELLED_POINTS}), labels AS (SELECT DISTINCT label FROM points), cells AS (
    SELECT k::INT AS k, a.label, b.label AS predicted FROM range(2, 7) counts(k), labels a, labels b
)
SELECT k, label AS true_label, predicted AS predicted_label, count(id) AS employees,
       (sum(if(label = predicted, 0, count(id))) OVER (PARTITION BY k))::BIGINT AS misclassified
FROM cells LEFT JOIN ({_label_votes_query("q.id % 5 = 0 AND t.id % 5 <> 0", 2, 6)}) USING (k, label, predicted)
GROUP BY k, label, predicted
"""

CLASS_SCORES = f"""
WITH points AS ({_LABELLED_POINTS}), votes AS ({_label_votes_query("q.id % 4 = 0 AND t.id % 4 <> 0", 3, 3)}), classes AS (
    SELECT name, count(*) FILTER (label = name) AS support,
           coalesce(avg((label = name)::INT) FILTER (predicted = name), 0) AS precision_score,
           coalesce(avg((predicted = name)::INT) FILTER (label = name), 0) AS recall_score
    FROM (SELECT label AS name FROM votes UNION SELECT predicted FROM votes), votes GROUP BY name
), scores AS (
    SELECT * FROM classes
    UNION ALL
    SELECT '(weighted)', sum(support)::BIGINT, sum(support * precision_score) / sum(support),
           sum(support * recall_score) / sum(support)
    FROM classes
)
SELECT * RENAME (name AS label),
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1
FROM scores
"""

NEAREST_PEERS = f"""
WITH points AS (
    SELECT employee, post_name, location,
           {expand_template("coalesce((@ - avg(@) OVER ()) / nullif(stddev_samp(@) OVER (), 0), 0) AS @", NUMERIC_FEATURES_1_5)}
    FROM ({COMPLETE_STAFF})
), pairs AS (
    SELECT q.employee, t.employee AS nearest, sqrt({expand_template("(q.@ - t.@) ** 2", NUMERIC_FEATURES_1_5, " + ")}) AS euclidean,
           {expand_template("abs(q.@ - t.@)", NUMERIC_FEATURES_1_5, " + ")} AS manhattan
    FROM points q JOIN points t USING (post_name, location) WHERE q.employee <> t.employee
)
SELECT employee, metric, count(*) OVER (PARTITION BY employee, metric) AS peers, nearest, distance
FROM (UNPIVOT pairs ON euclidean, manhattan INTO NAME metric VALUE distance)
QUALIFY row_number() OVER (PARTITION BY employee, metric ORDER BY round(distance, 9), nearest) = 1
"""

RANGE_ACCURACY_BY_K = f"""
WITH ranged AS ({_STAFF_WITH_PAY_RANGE}), points AS (SELECT *, {_ROLE_ENCODING} FROM ranged)
SELECT k, avg((label = predicted)::INT) FILTER (id % 2 <> 0) AS train_accuracy,
       avg((label = predicted)::INT) FILTER (id % 2 = 0) AS test_accuracy
FROM ({_votes_query("points q JOIN points t ON t.id % 2 <> 0", _ROLE_DISTANCE, 1, 10)}) GROUP BY k
"""

EXTRACT_RANGES = f"""
WITH ranged AS ({_STAFF_WITH_PAY_RANGE}), points AS (SELECT *, {_ROLE_ENCODING} FROM ranged), lines AS (
    SELECT line_no AS id, NULL AS label, age, {_ROLE_ENCODING},
           {expand_template("(@ IS NOT NULL AND @ NOT IN (SELECT @ FROM ranged WHERE @ IS NOT NULL))", ROLE_COLUMNS_1_4, " OR ")}
           AS unseen_level
    FROM payroll_1_4 WHERE age IS NOT NULL
)
SELECT id AS line_no, predicted AS predicted_range, unseen_level
FROM lines LEFT JOIN ({_votes_query("lines q, points t", _ROLE_DISTANCE, 2, 2)}) USING (id)
"""
