"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column; some
also read `lang` or `source`. Unless an operator documents otherwise:

* reports have one row per input row, so duplicate rows are preserved;
* rows with the same id but different text are treated as distinct, and null ids pass through;
* null text is treated as an empty string, and text is never truncated;
* other columns, regardless of name, are ignored by reports and preserved by filters;
* empty input produces an empty result.
"""

from pyspark import cloudpickle

import orderloom

# Serialize task helpers by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(orderloom)
