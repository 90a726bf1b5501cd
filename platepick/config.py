"""Constants of the recommender, gathered in one frozen settings object.

Every job takes a :class:`Settings` (default :data:`DEFAULT`), so tests and
callers can pin or vary a value without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone


# Gender recoding: raw value -> cleaned label; anything else (NULL included) is
# the default label. Matching is exact, so 'female' and ' Male' are Unknown.
GENDER_MAP = {"Male": "Male", "male": "Male", "Female": "Female", "?????": "Unknown"}
GENDER_DEFAULT = "Unknown"

# Age groups: right-closed bins (0,25], (25,35], (35,45], (45,55], (55,100].
AGE_EDGES = (0.0, 25.0, 35.0, 45.0, 55.0, 100.0)
AGE_LABELS = ("Young", "Adult", "Middle", "Senior", "Elder")

# Location type shares, and the label given to a missing type.
LOCATION_TYPES = ("Home", "Work", "Other", "Unknown")
UNKNOWN_LOCATION_TYPE = "Unknown"

# Interaction score weights: order count, spend share of the largest spend,
# favourite count, mean rating out of 5.
INTERACTION_WEIGHTS = (0.4, 0.3, 0.2, 0.1)
RATING_SCALE = 5.0

# Vendor popularity weights: total orders, unique customers, total favourites.
POPULARITY_WEIGHTS = (0.4, 0.3, 0.3)

# Submission file header and the fixed target written on every line.
SUBMISSION_HEADER = "CID X LOC_NUM X VENDOR target"
SUBMISSION_TARGET = 0


@dataclass(frozen=True)
class Settings:
    """Parameters of the cleaning, feature and model steps."""

    as_of_year: int = 2025
    as_of: datetime = datetime(2024, 10, 15, tzinfo=timezone.utc)
    created_at_format: str = "yyyy-MM-dd HH:mm:ss"
    age_bounds: tuple[float, float] = (13.0, 100.0)
    account_age_bounds: tuple[float, float] = (0.0, 3650.0)
    location_quantiles: tuple[float, float] = (0.01, 0.99)
    high_value_quantile: float = 0.8
    tag_vocabulary_size: int = 20
    # Areas: k = min(max_k, max(min_k, n // points_per_cluster)).
    min_clusters: int = 5
    max_clusters: int = 15
    points_per_cluster: int = 1000
    cluster_seed: int = 42
    cluster_restarts: int = 10
    cluster_max_iter: int = 300
    # Seeds are screened with this many Lloyd iterations each (run side by
    # side) on a grid of so many squares by side; the best is then run to an exact fixed point.
    cluster_screen_iter: int = 20
    cluster_grid: int = 256
    # At most so many squares sum up the points near borders of areas.
    border_squares: int = 1_000_000
    cluster_parallel_fits: int = 10
    # Vendor score forest.
    forest_trees: int = 30
    forest_max_depth: int = 15
    forest_feature_subset: str = "sqrt"
    forest_seed: int = 42
    # Memory per pass for split statistics; more nodes per pass means fewer passes.
    forest_max_memory_mb: int = 1024
    forest_parallel_trees: int = 8
    # The point at which every candidate vendor is scored.
    candidate_order_count: float = 1.0
    candidate_total_spent: float = 10.0
    # Requests made when no test locations are supplied: numbers 0..n-1.
    fallback_locations: int = 7


DEFAULT = Settings()
