"""Runnable jobs: each function takes a session and the folder holding the tables.

The folder holds one Parquet table per name (``biz_register``,
``biz_dump``, ``sls_boundary``, ``gc_submission``). Jobs that write outputs put
them under the session's shared folder (see :mod:`titikcek.session`).
"""
