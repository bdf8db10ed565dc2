"""Structured Streaming jobs for the change feed and incoming CSV pages.

The jobs take the same arguments as the batch jobs, plus a ``pace`` trigger configuration. By default, a job
processes all available files and returns the current contents of its table. Rerunning it with the same
``output_dir`` processes only new files. No job uses a watermark, since results must not depend on arrival order.
"""
