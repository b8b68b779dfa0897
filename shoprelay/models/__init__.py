"""Predictive models that are trained on the shop's history and produce scores for the CRM."""
