"""Account risk analytics on Spark: per-account behavioural features from a
bank's transfer ledger, labelled training sets from a list of alert accounts,
rare-class resampling and tree-ensemble models, and a prediction for every
listed account."""

__version__ = "0.1.0"
