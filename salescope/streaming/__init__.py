"""Results kept current while order lines arrive as a stream.

Each job is one Structured Streaming query over the folder where order-line
files land.  Exact distinct counts are kept by streaming de-duplication
(Spark's state store holds every distinct pair seen), sums and extremes by a
streaming aggregation, both without a watermark so that no line is ever
dropped for arriving late.  The aggregate is emitted in complete mode to
``foreachBatch``, which finishes it with the same code as the batch query
and overwrites the result table.  Progress and state live in the query's
checkpoint folder, so a stopped job resumes where it left off: no line is
lost or counted twice, whatever the batch boundaries.
"""
