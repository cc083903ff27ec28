"""Uplift analytics on Spark.

A library of DataFrame operators and jobs for analysing a randomized
advertising experiment and modelling uplift at scale: funnel rates and
treatment effects, data profiling, a two-model (T-learner) estimator built on
MLlib, batch and streaming scoring, and targeting evaluation (ranking, uplift
bins, Qini curves, policy tables, ROC AUC).

Sub-packages:

* ``sources``   - readers and writers of the experiment table, the raw CSV
  export, the stored report bundle and scoring requests.
* ``functions`` - column expressions shared by the operators (number checks,
  decision rules, rounding).
* ``operators`` - ``DataFrame -> DataFrame`` operators.
* ``learning``  - T-learner fitting, early stopping and the model bundle.
* ``plans``     - jobs that read tables from a data folder and run operators.
* ``streaming`` - Structured Streaming jobs over scoring requests.
"""

__version__ = "0.1.0"
