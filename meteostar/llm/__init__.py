"""Operators for preparing text corpora that language models are trained on.

Every operator takes and returns DataFrames. A column an operator adds
replaces an input column of the same name. Functions that run inside tasks
import this package, so a cluster needs it on its executors (`--py-files`).
"""
