-- Every quote; the job also puts them in time order.
SELECT * FROM quotes
