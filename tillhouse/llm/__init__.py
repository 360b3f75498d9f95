"""Operators that turn a corpus into training data for language models. README.md in this folder is the guide.

They all take documents with an integer ``doc_id`` and a ``text``, and agree on the awkward cases unless they say
otherwise: a null text is an empty one, texts of any length are read whole, a repeated row is one more document, a
null ``doc_id`` is carried along, an empty table gives an empty result, and a result column replaces an input
column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
