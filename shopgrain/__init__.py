"""shopgrain: Spark jobs that turn product reviews and business documents into language-model data.

The package is a set of DataFrame -> DataFrame and Column -> Column functions:

* ``functions``  column expressions: text rules, seeded choices, layouts, report templates
* ``sources``    readers and writers for raw review lines, JSONL corpora and knowledge documents
* ``operators``  table operators: preparation, sampling, profiling, retrieval, inference, logs
* ``plans``      whole jobs composed from the operators, and table-level entry points
* ``streaming``  Structured Streaming versions of the ingest, profile, prompt and log jobs
* ``models``     small deterministic encoder, generator and tokenizer used when no model is given
"""

__version__ = "0.1.0"
