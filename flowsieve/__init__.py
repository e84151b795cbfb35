"""Clean network-flow captures, then train and evaluate attack detectors on Spark.

The package is organised in layers, from lowest to highest:

``functions``   column expressions: labels, deterministic sampling, fingerprints, scores
``operators``   DataFrame transformations and model fitting
``sources``     readers and writers for captures, exports, models and incremental tables
``jobs``        batch jobs that read input paths and write to an output directory
``streaming``   streaming equivalents that process files as they arrive
``plans``       named queries over a directory of standard tables
``cli``         the command-line interface

The optional ``llm`` package is separate from these and prepares text corpora for language models.
"""

__version__ = "0.1.0"
