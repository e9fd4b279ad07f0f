"""Turn a corpus of pages or documents into training data for language models.

======================  =====================================================================================
``main_text``           Main content extraction from web pages using tag-path ratios.
``exact_duplicates``    Exact duplicate detection by sorting texts bytewise.
``near_duplicates``     Near-duplicate detection using Order MinHash and banded alignment.
``sanitising``          Redaction of personal data and terms that could reveal it.
``decontamination``     Benchmark leak detection, including variants with different numbers, names and units.
``language``            Naive Bayes language identification.
``toxicity``            Toxicity detection using a chain of linear classifiers.
``curriculum``          Source mixing with weights that change during training.
``sharding``            A two-pass shuffle into equal-sized shards.
``token_files``         Token ID files with Simple-8b encoding.
======================  =====================================================================================

``jobs`` applies each of them to the tables in a data directory. Documents have the columns ``doc_id`` and
``text``; null text is always treated as empty. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
