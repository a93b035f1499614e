"""Run history: which runs wrote and read each dataset, and how that changed over time.

Runs are ordered by `ts`, then `plan_id`. Every write overwrites its dataset, so the latest readable
run that writes a dataset, its *current run*, determines the dataset's current contents.
"""
