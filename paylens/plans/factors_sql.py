"""DuckDB SQL for the pairwise correlations between client 1.5's numeric features."""

from itertools import combinations

from paylens.plans.studies import NUMERIC_FEATURES_1_5
from paylens.plans.studies_sql import COMPLETE_STAFF

CORRELATIONS = f"WITH measured AS ({COMPLETE_STAFF})" + " UNION ALL ".join(f"""
    SELECT '{a}' AS column_1, '{b}' AS column_2, count(*) AS row_count,
           if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM measured
    """ for a, b in combinations(sorted(NUMERIC_FEATURES_1_5), 2))
