"""Registry of learners by model type."""

from dataclasses import fields

from prepcast.errors import ModelError
from prepcast.models.forest import Forest
from prepcast.models.interfaces import Learner
from prepcast.models.linear import Lasso, Ridge
from prepcast.models.trees import Boosted, Leafwise

LEARNERS = {
    learner_cls.model_type: learner_cls
    for learner_cls in (Ridge, Lasso, Forest, Boosted, Leafwise)
}

DEFAULT_MODEL_TYPE = Boosted.model_type

# Model types included in comparisons and averaged in the ensemble.
MAIN_MODEL_TYPES = (Ridge.model_type, Forest.model_type, Boosted.model_type)


def get_learner(model_type: str | Learner, **settings: object) -> Learner:
    """Create the named learner, with ``settings`` overriding its defaults. A ``Learner`` is returned unchanged."""
    if isinstance(model_type, Learner):
        return model_type
    if model_type not in LEARNERS:
        raise ModelError(
            f"unknown model type {model_type!r}; choose from {', '.join(LEARNERS)}"
        )
    unknown = set(settings) - {field.name for field in fields(LEARNERS[model_type])}
    if unknown:
        raise ModelError(
            f"unknown settings for a {model_type} model: {', '.join(sorted(unknown))}"
        )
    return LEARNERS[model_type](**settings)
