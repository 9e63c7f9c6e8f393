"""Text corpus preparation for language model training.

Documents have `doc_id` (bigint) and `text` columns. Operators named `with_...` add columns to every
input row, replacing columns of the same name and preserving all others. Nothing else in Milepost
depends on this package.
"""
