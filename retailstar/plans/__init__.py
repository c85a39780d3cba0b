"""The analyses of the sales warehouse, as DataFrame functions.

Each function takes the raw feeds it needs and returns a lazy DataFrame.
Revenue is quantity x unit price, exact to the cent; the register's own
total is never trusted.  Joined analyses aggregate the sales lines by
dimension key first and join the much smaller result, which keeps hot keys
from concentrating in one task.
"""
