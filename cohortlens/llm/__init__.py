"""Operations of a training-data pipeline over document, page and vector tables.

Each module holds one operation as DataFrame -> DataFrame functions; the jobs
that read tables and return results are in ``queries``.
"""
