"""tabfit: supervised model fitting, evaluation and selection over Spark tables.

The package turns raw curve, image and feature tables into clean training
tables, fits polynomial least-squares / ridge / lasso models, gradient and
mini-batch fits, dense neural networks and multinomial logistic regression,
and runs model-selection analyses (degree and penalty sweeps,
cross-validation, bootstrap bias-variance).  All data work runs as Spark
DataFrame jobs; only model-sized values ever reach the driver.

Layout:
    sources    table readers, validation / cleaning, model stores, upserts
    functions  Column expressions: seeded hashing, activations, losses
    operators  reusable DataFrame operators: ranking, sampling, moments,
               linear solvers, network scoring and training, metrics
    plans      the end-to-end jobs, one function per job
    streaming  Structured Streaming versions of the cleaning and scoring jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
