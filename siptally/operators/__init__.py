"""DataFrame-to-DataFrame transformations.

A ``posts`` argument follows the raw post schema (see ``sources.tables``). A ``cube`` argument has
``drink_type``, ``count`` and any cube keys that the operator groups by.
"""
