"""Save and load the payment risk model so scoring can run without retraining."""

from orderloom.operators.failure_risk import RiskModel
from orderloom.sources.store import Store, Table, replace

RISK_WEIGHTS = Table("risk_weights", "intercept double, slopes array<double>")
RISK_HISTORY = Table(
    "risk_history", "customer_id string, settled bigint, failures bigint"
)


def save_model(store: Store, model: RiskModel) -> None:
    store.commit(
        replace(RISK_WEIGHTS, model.weights), replace(RISK_HISTORY, model.history)
    )


def load_model(store: Store) -> RiskModel:
    if not store.folders(RISK_WEIGHTS):
        raise LookupError(f"{store.root} holds no risk model")
    return RiskModel(store.read(RISK_WEIGHTS), store.read(RISK_HISTORY))
