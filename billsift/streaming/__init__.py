"""Structured Streaming jobs that incrementally update a store as invoices arrive.

None of them uses a watermark, because an audit must not drop late data. Their results are independent of arrival
order, micro-batch boundaries, duplicate deliveries and restarts.
"""
