"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

No job uses a watermark, because reviews can arrive years late and must not be dropped. Results are independent
of micro-batch boundaries and restarts. Only tag lists are order-dependent: their files should arrive in
filename order.
"""
