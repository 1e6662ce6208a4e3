"""DataFrame -> DataFrame stages of the shop directory job and the reports around it."""
