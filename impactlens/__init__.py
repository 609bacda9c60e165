"""impactlens: research-impact analytics on Spark.

Analyses over a scholarly corpus of publications, grants, organisations,
patents and datasets: publication impact features and a linear impact
model, a relevance/impact/accessibility segmentation of datasets, and a
cohort view of which patents stay in force. Everything is expressed with
Spark DataFrames and runs distributed; see the README for the job list.
"""

__version__ = "0.1.0"
