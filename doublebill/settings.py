"""Default thresholds and cohort sizes, and validation of job parameters."""

import inspect
from collections.abc import Callable
from functools import wraps
from numbers import Integral
from typing import Any, NamedTuple, ParamSpec, TypeVar

# Defaults: minimum viewers for a frequent film, minimum rule confidence, and the cohort's film and user limits.
MIN_SUPPORT = 100
MIN_CONFIDENCE = 0.7
NUM_MOVIES = 100
NUM_USERS = 330_975
# Cohort sizes for the default sweep.
SWEEP_SIZES = (500, 5_000, 41_250, 82_500, 165_000, 330_000)

Settings = ParamSpec("Settings")
Result = TypeVar("Result")


class Domain(NamedTuple):
    """The valid values for a parameter, as a human-readable description and a predicate."""

    wording: str
    allows: Callable[[Any], bool]

    def check(self, name: str, value: object) -> None:
        """Raise ``ValueError`` if ``value`` is outside this domain."""
        if not self.allows(value):
            raise ValueError(f"{name} must be {self.wording}, got {value!r}")

    def several(self) -> "Domain":
        """Return a domain that accepts non-empty lists of values from this domain."""
        return Domain(
            f"a non-empty list, each {self.wording}",
            lambda values: values and all(map(self.allows, values)),
        )


def _integer_at_least(minimum: int) -> Domain:
    return Domain(
        f"a whole number of {minimum} or more",
        lambda value: isinstance(value, Integral) and value >= minimum,
    )


NON_NEGATIVE_INT = _integer_at_least(0)
POSITIVE_INT = _integer_at_least(1)
OPTIONAL_LIMIT = Domain(
    f"{NON_NEGATIVE_INT.wording}, or None for no cap",
    lambda value: value is None or NON_NEGATIVE_INT.allows(value),
)
FRACTION = Domain("from 0 to 1", lambda value: 0 <= value <= 1)
POSITIVE_FRACTION = Domain("above 0 and at most 1", lambda value: 0 < value <= 1)
PERCENT = Domain(
    "a whole number from 0 to 100",
    lambda value: NON_NEGATIVE_INT.allows(value) and value <= 100,
)
FILE_FORMAT = Domain("csv or json", lambda value: value in ("csv", "json"))

# Keyed by parameter name, so a name must have the same meaning in every function that uses it.
DOMAINS = {
    **dict.fromkeys(
        [
            "min_support",
            "min_films",
            "min_viewers",
            "min_raters",
            "gap_seconds",
            "extra_trees",
        ],
        NON_NEGATIVE_INT,
    ),
    **dict.fromkeys(["num_users", "num_movies", "n"], OPTIONAL_LIMIT),
    **dict.fromkeys(
        [
            "k",
            "min_size",
            "folds",
            "seconds",
            "weeks",
            "months",
            "reach",
            "files_per_batch",
        ],
        POSITIVE_INT,
    ),
    **dict.fromkeys(["min_confidence", "min_share", "max_ratio", "share"], FRACTION),
    **dict.fromkeys(
        ["min_jaccard", "min_reach", "min_gain", "risk", "tolerance"], POSITIVE_FRACTION
    ),
    **dict.fromkeys(["sizes", "min_supports"], NON_NEGATIVE_INT.several()),
    "min_gains": POSITIVE_FRACTION.several(),
    "min_confidences": FRACTION.several(),
    "min_reach_pct": PERCENT,
    "min_confidence_pcts": PERCENT.several(),
    "min_expected": Domain("above 0", lambda value: value > 0),
    "damping": Domain("at least 0 and below 1", lambda value: 0 <= value < 1),
    "num_segments": _integer_at_least(2),
    "formats": FILE_FORMAT.several(),
}


def validate_arguments(
    function: Callable[Settings, Result],
) -> Callable[Settings, Result]:
    """Decorate ``function`` to validate its arguments against ``DOMAINS`` before it runs."""
    signature = inspect.signature(function)

    @wraps(function)
    def wrapper(*args: Settings.args, **kwargs: Settings.kwargs) -> Result:
        for name, value in signature.bind(*args, **kwargs).arguments.items():
            if name in DOMAINS:
                DOMAINS[name].check(name, value)
        return function(*args, **kwargs)

    return wrapper
