-- uses: user_requests
SELECT path, count(*) AS requests FROM user_requests
GROUP BY path HAVING 500 * count(*) >= (SELECT count(*) FROM user_requests)
