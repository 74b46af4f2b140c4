"""Streaming checks that run continuously as files arrive.

No watermarks are used: warehouse rows can arrive weeks late and must still be counted, so state is
retained for every key. Each job checkpoints to its own folder and resumes from that checkpoint.
"""
