"""Structured Streaming queries that update tables as answers, deliveries and scores arrive.

None of the queries uses a watermark. Answers can arrive weeks late and corrections a year late, and
none may be dropped, so the results are independent of arrival order and micro-batch boundaries.
"""
