"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless stated otherwise, they
preserve all input rows and columns and add their own columns, overwriting any input columns with the same names.
Each operator documents how it handles nulls, empty and long texts, ties and duplicate rows. Empty input always
produces empty output.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""

from pricegap.session import register_module_by_value

register_module_by_value(__name__)
